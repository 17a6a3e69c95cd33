"""Partitioned Parquet tables, path-based or in the catalog, with idempotent overwrites."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from feedscope.session import temporary_settings
from feedscope.sources.schemas import SchemaError
from feedscope.workspace import materialize

CATALOG_PREFIX = "table:"


def catalog_name(location: str) -> str | None:
    """Return the table name from a location like "table:analytics.summary", or None for a path."""
    return (
        location.removeprefix(CATALOG_PREFIX)
        if location.startswith(CATALOG_PREFIX)
        else None
    )


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """Read a catalog table or a Parquet path."""
    if table_name := catalog_name(location):
        return spark.table(table_name)
    df = spark.read.parquet(location)
    # Declare TIMESTAMP_NTZ columns as TIMESTAMP so the reader interprets them as UTC. This avoids
    # a cast, which would block predicate pushdown on time filters.
    fields = [
        (
            StructField(field.name, TimestampType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in df.schema
    ]
    if fields == df.schema.fields:
        return df
    return spark.read.schema(StructType(fields)).parquet(location)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


@dataclass(frozen=True)
class Table:
    """A table whose partitions, usually daily, are overwritten in full.

    Set `bulky` if partition size grows with traffic: each partition is then rebalanced across
    write tasks according to its size. Otherwise each partition is written as a single file.
    """

    spark: SparkSession
    location: str
    schema: StructType
    partition_by: tuple[str, ...]
    bulky: bool = False

    @classmethod
    def like(
        cls, df: DataFrame, location: str, *partition_by: str, bulky: bool = False
    ) -> Table:
        """Return a table at `location` with the same schema as `df`."""
        return cls(df.sparkSession, location, df.schema, partition_by, bulky)

    def create(self) -> Table:
        """Create an empty table if it does not exist."""
        writer = (
            create_empty_df(self.spark, self.schema)
            .write.mode("ignore")
            .format("parquet")
        )
        writer = writer.partitionBy(*self.partition_by)
        if table_name := catalog_name(self.location):
            writer.saveAsTable(table_name)
        else:
            writer.save(self.location)
        return self

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        if table_name := catalog_name(self.location):
            df = self.spark.table(table_name)
        else:
            df = self.spark.read.schema(self.schema).parquet(self.location)
        return df.select(*self.schema.names)

    def read_partitions(self, values: Iterable[date | int]) -> DataFrame:
        """Read the partitions matching the given values of the first partition column.

        Only those directories are listed, so the cost doesn't grow with the table.
        """
        partition_column = self.partition_by[0]
        if catalog_name(self.location):
            return self.read().filter(F.col(partition_column).isin(list(values)))
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        if existing_values := self.stored_among(values):
            return reader.parquet(*map(self._folder, existing_values)).select(
                *self.schema.names
            )
        return create_empty_df(self.spark, self.schema)

    def stored_among(self, values: Iterable[date | int]) -> set[date | int]:
        """Return the subset of `values` that exist in the first partition column."""
        if catalog_name(self.location):
            partitions_df = (
                self.read_partitions(values).select(self.partition_by[0]).distinct()
            )
            return {value for (value,) in partitions_df.collect()}
        return {value for value in values if exists(self.spark, self._folder(value))}

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Spark stages the files and commits each partition only after the whole job succeeds,
        so a failed job leaves no partial partition and a retry creates no duplicates.
        """
        writer = self._writer(df).mode("overwrite")
        if table_name := catalog_name(self.location):
            self._check_partitioning(table_name)
            # Catalog tables ignore the writer option and would be truncated without this setting.
            overwrite_conf = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
            with temporary_settings(self.spark, overwrite_conf):
                writer.insertInto(table_name)
        else:
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.location)

    def append(self, df: DataFrame) -> None:
        """Append rows. Unlike `replace`, this is not idempotent: a rerun writes duplicates."""
        writer = self._writer(df).mode("append")
        if table_name := catalog_name(self.location):
            writer.insertInto(table_name)
        else:
            writer.parquet(self.location)

    def _folder(self, value: date | int) -> str:
        return f"{self.location}/{self.partition_by[0]}={value}"

    def _check_partitioning(self, table_name: str) -> None:
        """Raise if the table's partitioning differs, as an overwrite could delete other rows."""
        actual = tuple(
            c.name for c in self.spark.catalog.listColumns(table_name) if c.isPartition
        )
        if actual != self.partition_by:
            raise SchemaError(
                f"{table_name} must be partitioned by {', '.join(self.partition_by)}"
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.bulky:
            df = df.hint("rebalance", *self.partition_by)
        else:
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        if table_name := catalog_name(self.location):
            return df.select(*self.spark.table(table_name).columns).write
        return df.select(*self.schema.names).write.partitionBy(*self.partition_by)


def save_result(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with a job's result, even if it is empty, and read it back.

    The new result is materialized before any existing output is deleted.
    """
    spark = df.sparkSession
    (materialize(df) if exists(spark, path) else df).write.parquet(
        path, mode="overwrite"
    )
    return spark.read.schema(df.schema).parquet(path)


def save_partition(
    df: DataFrame, base_path: str, **partition_spec: object
) -> DataFrame:
    """Overwrite a single partition, such as `run_date=...`, using `save_result`."""
    segments = (
        f"{name}={quote(str(value), safe='')}" for name, value in partition_spec.items()
    )
    return save_result(df, "/".join([base_path, *segments]))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists, on any filesystem that Spark supports."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the path is a single file."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
