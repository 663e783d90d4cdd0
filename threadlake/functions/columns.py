"""General-purpose column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
)

ColumnOrName = Column | str

_PRECISE_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def array_size_or_zero(array: ColumnOrName) -> Column:
    """Return the number of elements in the array, or 0 if the array is null."""
    return zero_if_null(array_size(array))


def row_hash() -> Column:
    """Return a SHA-256 hash of all columns, for null-safe comparison of entire rows."""
    return unhex(sha2(to_json(struct("*"), _PRECISE_TIMESTAMP_OPTIONS), 256))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers and round down, including for negative values, without casting to double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
