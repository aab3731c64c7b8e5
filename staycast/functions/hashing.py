"""Deterministic pseudo-random values that do not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    hll_sketch_agg,
    md5,
    substring,
    when,
    xxhash64,
)

from staycast.functions.numbers import as_column
from staycast.settings import FOLDS

# 2**14 registers give a standard error below 1%.
_SKETCH_BITS = 14


def fold_of(key: Column | str = "employee_id", folds: int = FOLDS) -> Column:
    """Assign a fold by key hash. All years of an employee share a fold to prevent leakage."""
    return (_md5_word(as_column(key).cast("string"), 0) % folds).cast("int")


def noise_label(*keys: Column | str, percent: int = 10) -> Column:
    """Generate a pseudo-random label with no signal that is 1 for about `percent`% of keys."""
    return (_md5_word(concat_ws(":", *keys), 1) % 100 < percent).cast("int")


def value_hash(value: Column | str) -> Column:
    """Return a 64-bit hash of a value of any type, preserving nulls."""
    return when(as_column(value).isNotNull(), xxhash64(value))


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate an integer column into a mergeable HyperLogLog sketch of its distinct values."""
    return hll_sketch_agg(value, _SKETCH_BITS)


def _md5_word(text: Column, index: int) -> Column:
    return conv(substring(md5(text), 8 * index + 1, 8), 16, 10).cast("bigint")
