"""Hash bucketing that other systems can reproduce."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark starts XXH64 from seed 42 and seeds each subsequent argument with the running hash.
# This value hashes to 0, so the next argument gets the standard seed.
_HASHES_TO_ZERO = -365884300664092260

_INTEGER_TYPES = {32: "int", 64: "bigint"}


def hash_bucket(identifier: Column, num_buckets: int = 50, width: int = 64) -> Column:
    """Return the unsigned XXH64 hash (seed 0) of an id's little-endian bytes, modulo `num_buckets`.

    `width` is the number of bits hashed; 32 matches systems that store ids in four bytes.
    """
    if width not in _INTEGER_TYPES:
        raise ValueError(f"width must be 32 or 64, not {width}")
    shift = 64 - width
    low_bits = F.shiftright(F.shiftleft(identifier.cast("bigint"), shift), shift)
    signed_hash = F.xxhash64(
        F.lit(_HASHES_TO_ZERO), low_bits.cast(_INTEGER_TYPES[width])
    )
    unsigned_offset = F.when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    return (
        (F.pmod(signed_hash, F.lit(num_buckets)) + unsigned_offset) % num_buckets
    ).cast("int")
