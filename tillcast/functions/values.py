"""Validation and cleaning of values that may be null, NaN, infinite or negative."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_not_null(*cols: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this filter is pushed down to the scan."""
    return reduce(and_, (as_column(col).isNotNull() for col in cols))


def all_finite(*cols: ColumnOrName) -> Column:
    """Check that no column is null, NaN or infinite. Never returns null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return reduce(
        and_, (as_column(col).isNotNull() & (F.abs(col) < math.inf) for col in cols)
    )


def is_finite_array(col: ColumnOrName) -> Column:
    """Check that an array is non-null and has no null, NaN or infinite elements. Never returns null."""
    # arrays_overlap returns null, not false, for an array that contains a null.
    return F.arrays_overlap(col, F.lit([math.nan, math.inf, -math.inf])).eqNullSafe(
        False
    )


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(all_finite(col), as_column(col))


def clip_at_zero(col: ColumnOrName) -> Column:
    """Clip negative demand to 0. Null and NaN also become 0, so filter out missing values first."""
    return F.greatest(F.lit(0.0), F.nanvl(col, F.lit(0.0)))


def to_whole_units(col: ColumnOrName) -> Column:
    """Clip negative demand to 0 and truncate to whole units."""
    return clip_at_zero(col).cast("bigint")


def hash_bucket(id_col: ColumnOrName, num_buckets: int) -> Column:
    """Hash an id to a bucket in ``[0, num_buckets)``. Reproducible across runs and in any system with MD5."""
    hash_prefix = F.conv(
        F.substring(F.md5(as_column(id_col).cast("string")), 1, 8), 16, 10
    )
    return (hash_prefix.cast("bigint") % num_buckets).cast("int")
