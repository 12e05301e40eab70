"""Report aggregations that return 0 instead of null when there are no values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def sum_or_zero(column: Column | str) -> Column:
    """Return the sum of ``column``, or 0 if the group has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def totals(*names: str) -> list[Column]:
    """Apply :func:`sum_or_zero` to each named column, preserving the column names."""
    return [sum_or_zero(name).alias(name) for name in names]
