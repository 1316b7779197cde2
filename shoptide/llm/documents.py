"""Column expressions and reshaping helpers shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def split_lines(text: Column) -> Column:
    """Split ``text`` on line feeds. Empty text produces one empty line."""
    return split(text, "\n")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a named column into the lambda of an array function, where it would
    be recomputed for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def uniform(*values: Column) -> Column:
    """Hash ``values`` to a uniform number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def row_key(text: str = "text") -> Column:
    """Build a join key that works even if ``doc_id`` is null or shared by different texts."""
    key = struct("doc_id", xxhash64(text_or_empty(text)))
    return key.cast("struct<doc_id: bigint, text_hash: bigint>")


def pack_columns(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``document`` struct to avoid name collisions, and add ``extra_columns``."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return docs.select(struct("*").alias("document"), *aliased)


def unpack_columns(df: DataFrame, *names: str, **computed: Column) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and append the given ones.

    The given columns take precedence when names collide.
    """
    outputs = {name: col(name) for name in names} | computed
    passthrough = [
        name
        for name in df.schema["document"].dataType.names
        if name.lower() not in outputs
    ]
    # With a single projection, a name inside a lambda could resolve to a column being unpacked.
    df = df.select(
        "document", *(column.alias(name) for name, column in outputs.items())
    )
    return df.select(
        *(col("document")[name].alias(name) for name in passthrough), *outputs
    )
