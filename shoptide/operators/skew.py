"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shoptide.session import get_shuffle_partitions

# A key is hot if it exceeds both this row count and this share of all rows. The share defaults
# to half that of an average shuffle partition.
MIN_ROWS_SETTING = "spark.shoptide.hotKeys.minRows"
MIN_SHARE_SETTING = "spark.shoptide.hotKeys.minShare"

# Maximum row count for broadcasting a lookup table of known size.
BROADCAST_SETTING = "spark.shoptide.broadcast.maxRows"

DEFAULT_MIN_ROWS = 20_000
DEFAULT_BROADCAST_ROWS = 500_000
MIN_SLICES_PER_HOT_KEY = 4
SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts of hot keys, indexed by key hash, and the target rows per slice.

    Operators use this only to distribute work. False positives and false negatives affect
    performance, never the result.
    """

    keys: tuple[str, ...]
    rows_by_hash: dict[int, int]
    slice_rows: int

    def __bool__(self) -> bool:
        return bool(self.rows_by_hash)

    @property
    def hash(self) -> Column:
        """The hash of a row's key."""
        return _key_hash(self.keys)

    @cached_property
    def is_hot(self) -> Column:
        """True for rows with a hot key."""
        return self.hash.isin(list(self.rows_by_hash))

    @property
    def salts(self) -> int:
        """The number of salt buckets needed for the largest key."""
        return math.ceil(max(self.rows_by_hash.values(), default=1) / self.slice_rows)

    def scattered(self, df: DataFrame, salt_col: str = "salt") -> DataFrame:
        """Salt hot keys by row hash. Identical rows get the same salt."""
        salt = pmod(xxhash64(*df.columns), lit(self.salts)).cast("int")
        return df.withColumn(salt_col, when(self.is_hot, salt).otherwise(0))

    def replicated(self, df: DataFrame, salt_col: str = "salt") -> DataFrame:
        """Replicate hot-key rows once for each salt value that ``scattered`` can assign."""
        max_salt = when(self.is_hot, self.salts - 1).otherwise(0)
        return df.withColumn(salt_col, explode(sequence(lit(0), max_salt)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys from a sample. The minimum share bounds the number of hot keys.

    If ``keys`` is empty, all rows form a single group that is always treated as hot.
    """
    spark = df.sparkSession
    min_share = float(
        spark.conf.get(MIN_SHARE_SETTING, str(0.5 / get_shuffle_partitions(spark)))
    )
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / min_rows)
    top_keys = (
        df.sample(fraction, seed=0)
        .select(_key_hash(keys).alias("hash"))
        .rollup("hash")
        .count()
        .orderBy(desc("count"), "hash")
        .limit(math.ceil(1 / min_share) + 1)
    )
    sizes = {
        key_hash: math.ceil(count / fraction) for key_hash, count in top_keys.collect()
    }
    total_rows = sizes.pop(None, 1)
    threshold = max(min_rows, total_rows * min_share)
    hot_key_sizes = {
        key_hash: size for key_hash, size in sizes.items() if size > threshold
    }
    slice_rows = math.ceil(threshold / MIN_SLICES_PER_HOT_KEY)
    return HotKeys(tuple(keys), hot_key_sizes if keys else {0: total_rows}, slice_rows)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with fewer rows per key, salting hot keys.

    The join keys must have the same types on both sides. For a narrow lookup table of known size,
    pass ``lookup_rows`` to use a broadcast join when it is within the broadcast threshold.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be a {how!r} join.")
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    if lookup_rows is not None and lookup_rows <= broadcast_threshold:
        return df.join(broadcast(lookup), list(keys), how)
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    return (
        hot_keys.scattered(df)
        .join(hot_keys.replicated(lookup), [*keys, "salt"], how)
        .drop("salt")
    )


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting keys that are hot on either or both sides."""
    hot_left = find_hot_keys(left, keys)
    hot_right = find_hot_keys(right, keys)
    salt_cols = []
    if hot_left:
        salt_cols.append("left_salt")
        left = hot_left.scattered(left, salt_cols[-1])
        right = hot_left.replicated(right, salt_cols[-1])
    if hot_right:
        salt_cols.append("right_salt")
        left = hot_right.replicated(left, salt_cols[-1])
        right = hot_right.scattered(right, salt_cols[-1])
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0).cast("long")
