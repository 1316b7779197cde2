"""Small test corpora and helpers. All text, including the junk text, is synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ta ke mo ri na su lo pe di va".split(),
    "bb": "schu ber ung keit ö zwi heit ach grü tz".split(),
    "cc": "ло ни ка ре ст вы ду мя по зе".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score predicted strength features row key keys position high low batch lost claim n_lines
    n_dropped read tokens token labels matches best lang_pred turn draw bucket count n_tokens
    fingerprint text_hash group component component_id repeat token_ids decoded term terms kept
    cell weight probability selected salt document n_words clean_text base_failed lost_share
""".split()


def generate_prose(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    """Generate random text with six words per sentence and three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 6]).capitalize() + "." for i in range(0, num_words, 6)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def generate_junk_text(seed: int) -> str:
    """Generate low-quality text: a navigation menu, all caps, symbol spam or a repeated word."""
    words = generate_prose(seed).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        f"{words[0]} " * 60,
    ]
    return variants[seed % len(variants)]


LONG_TEXT = generate_prose(1, 70_000)

# ``(doc_id, text)`` rows covering edge-case text, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c\n"),
    (4, "One"),
    (5, "two  WORDS\n"),
    (
        6,
        "ÉCOLE İstanbul ǅ K 漢字 😀😀 no\u00a0break\u2028here \x00 \x1c\x85 <|endoftext|> it's",
    ),
    (7, "12345 !!! 678"),
    (8, LONG_TEXT),
    (9, generate_prose(2)),
    (9, generate_prose(2)),
    (10, generate_prose(2)),
    (11, generate_prose(3)),
    (11, generate_prose(4)),
    (None, generate_prose(3) + "\n" + generate_prose(5)),
    (None, generate_prose(5)),
    (None, None),
    (-(2**63), generate_prose(6)),
    (2**63 - 1, generate_prose(6).upper()),
]


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return create_df(spark, DOCUMENT_SCHEMA, build_document_rows(rows)).coalesce(2)


def build_document_rows(rows) -> list[tuple]:
    """Pad tuples with nulls and append ``n_chars`` to match ``DOCUMENT_SCHEMA``."""
    return [(*(*row, None, None)[:4], row[1] and len(row[1]) or 0) for row in rows]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a string column for each name that could collide with an operator's own columns."""
    return docs.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the values of ``columns`` as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    df.explain()
    return capsys.readouterr().out
