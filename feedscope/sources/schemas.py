"""Schema definitions and schema validation for source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from feedscope.functions.clock import assume_utc


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


FEED_SCHEMA = _build_schema(
    user_id=LongType(),
    post_id=LongType(),
    action=StringType(),
    time=TimestampType(),
    gender=IntegerType(),
    age=IntegerType(),
    os=StringType(),
    source=StringType(),
    exp_group=IntegerType(),
)

MESSAGE_SCHEMA = _build_schema(
    user_id=LongType(),
    receiver_id=LongType(),
    time=TimestampType(),
    gender=IntegerType(),
    os=StringType(),
    source=StringType(),
)

EXPERIMENT_SCHEMA = _build_schema(
    experiment_id=LongType(),
    first_date=DateType(),
    last_date=DateType(),
    control_group=IntegerType(),
    treatment_group=IntegerType(),
)

EXPORT_SCHEMA = _build_schema(line_id=LongType(), line_text=StringType())

MEASUREMENT_SCHEMA = _build_schema(
    ts=TimestampType(), event_type=StringType(), value=DoubleType()
)

SUMMARY_SCHEMA = _build_schema(
    event_date=DateType(),
    dimension=StringType(),
    dimension_value=StringType(),
    views=LongType(),
    likes=LongType(),
    messages_received=LongType(),
    messages_sent=LongType(),
    users_received=LongType(),
    users_sent=LongType(),
)


def conform_to_schema(
    df: DataFrame, schema: StructType, location: str, *extra_cols: str
) -> DataFrame:
    """Select the columns in `schema`, cast to their declared types, followed by `extra_cols`.

    Passing the schema to the reader would silently fill missing columns with nulls, so the
    source schema is validated against it instead, and all errors are reported together.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in source_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_convertible(source_types[field.name], field.dataType):
            actual = source_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(
                f"column {field.name} is {actual}, which can't be read as {expected}"
            )
    if errors:
        raise SchemaError(f"{location}: {'; '.join(errors)}")
    return df.select(
        *(_cast_column(field, source_types[field.name]) for field in schema),
        *extra_cols,
    )


def _is_convertible(source_type: DataType, target_type: DataType) -> bool:
    if source_type == target_type or isinstance(source_type, NullType):
        return True
    if isinstance(target_type, IntegralType):
        # Spark reads unsigned 64-bit integers as decimals with scale 0.
        is_integral_decimal = (
            isinstance(source_type, DecimalType) and source_type.scale == 0
        )
        return is_integral_decimal or isinstance(source_type, IntegralType)
    if isinstance(target_type, DoubleType):
        return isinstance(source_type, NumericType)
    return isinstance(target_type, TimestampType) and isinstance(
        source_type, TimestampNTZType
    )


def _cast_column(field: StructField, source_type: DataType) -> Column | str:
    if source_type == field.dataType:
        return field.name
    if isinstance(source_type, TimestampNTZType):
        return assume_utc(F.col(field.name)).alias(field.name)
    return F.col(field.name).cast(field.dataType)
