"""Applies Python functions to column values using Arrow UDFs with a bounded batch size."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import shoptide
from shoptide.llm.documents import text_or_empty

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(shoptide)


def text_bytes(column: str = "text") -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def map_values(values: Column, func: Callable, return_type: str) -> Column:
    """Apply ``func`` to each value, giving a ``return_type`` column. Arrays are passed as ndarrays."""
    return map_values_with_setup(values, lambda: func, return_type)


def map_values_with_setup(
    values: Column, setup: Callable[[], Callable], return_type: str
) -> Column:
    """Like ``map_values``, but call ``setup`` once per task to build the function.

    A batch of 10,000 documents can be very large, so this sets a byte limit for the session's Arrow
    batches if none is configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = setup()
        for batch in batches:
            yield pa.array(
                list(map(func, batch.to_numpy(zero_copy_only=False))), arrow_type
            )

    return arrow_udf(apply, spark_type)(values)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder, name)
