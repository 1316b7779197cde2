"""Replay a stored feed as incremental loads in arrival order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx


def split_into_loads(df: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split all rows into ``num_loads`` consecutive ``seq`` ranges of roughly equal size."""
    if num_loads < 2:
        return [df]
    quantiles = [i / num_loads for i in range(1, num_loads)]
    bounds = df.agg(percentile_approx("seq", quantiles, 100)).first()[0] or [0] * len(
        quantiles
    )
    seq = col("seq")
    inner_filters = [
        (seq > low) & (seq <= high) for low, high in zip(bounds, bounds[1:])
    ]
    return [
        df.filter(cond) for cond in (seq <= bounds[0], *inner_filters, seq > bounds[-1])
    ]


def write_in_loads(df: DataFrame, folder: str, num_loads: int) -> Iterator[bool]:
    """Write one load to ``folder`` per iteration, yielding whether more loads remain."""
    for load_number, load_df in enumerate(split_into_loads(df, num_loads), start=1):
        load_df.write.parquet(f"{folder}/load-{load_number:05d}")
        yield load_number < num_loads
