"""Range partitioning on an integer column, with roughly equal row counts per range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx


def compute_range_bounds(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return up to ``num_ranges`` sorted, inclusive upper bounds, or ``[]`` if there are no values."""
    fractions = [(index + 1) / num_ranges for index in range(num_ranges)]
    quantiles = percentile_approx(column, fractions, max(10_000, 10 * num_ranges))
    bounds, max_value = df.select(quantiles, F.max(column)).first()
    return sorted({*bounds[:-1], max_value}) if bounds else []


def range_index(column: str, bounds: Sequence[int]) -> Column:
    """Build a binary search expression for a row's range index. Nulls map to the last range."""

    def build_search_sql(low: int, high: int) -> str:
        if low >= high:
            return str(low)
        middle = (low + high) // 2
        lower_sql = build_search_sql(low, middle)
        upper_sql = build_search_sql(middle + 1, high)
        return f"if(`{column}` <= {bounds[middle]}, {lower_sql}, {upper_sql})"

    return expr(build_search_sql(0, len(bounds) - 1))
