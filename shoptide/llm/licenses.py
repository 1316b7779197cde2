"""Detects license names and text blocks that contain most of a license template.

Words are sequences of digits, a-z and non-ASCII characters, after ASCII lowercasing. A block ends
at a blank line or a line that ends a sentence, so a line-wrapped notice stays in one block. Blocks
are tokenised into word bigrams, because unigrams would match "all rights reserved" in any long
paragraph.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    col,
    collect_set,
    greatest,
    ifnull,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from shoptide.llm.containment import containment_join
from shoptide.llm.documents import row_key
from shoptide.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from shoptide.llm.tasks import map_values, text_bytes
from shoptide.session import materialize

WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
BLOCK_END = re.compile(rb"[.!?\n][ \t\r]*\n")

PARSED_TEXT_SCHEMA = """struct<
    n_words: bigint,
    phrases: array<struct<first_word: bigint, label: string>>,
    blocks: array<struct<first_word: bigint, n_words: bigint, tokens: array<int>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return a license report with one row per input row and only the following columns.

    - ``doc_id`` and ``n_words``.
    - ``phrases``: ``(first_word, label)`` for each phrase occurrence, with 0-based word offsets.
    - ``matches``: ``(first_word, n_words, label, containment)`` for each block and template where
      the block contains at least a ``threshold`` fraction of the template's tokens.
    - ``labels``: the sorted distinct labels from ``phrases`` and ``matches``.
    - ``score``: the highest containment; 1 if a phrase matches, and 0 if nothing matches.

    Null or empty text has no words and no matches. Duplicate rows and rows with a null id are each
    reported, and empty input gives an empty report. Texts of any length are read once, in full,
    and never shuffled. Each template must have at least two words.
    """
    labelled_templates = [
        (label, text) for label, texts in templates.items() for text in texts
    ]
    bigram_sets = [
        set(pairwise(license_words(text.encode()))) for _, text in labelled_templates
    ]
    token_ids = {
        bigram: idx for idx, bigram in enumerate(sorted(set().union(*bigram_sets)))
    }
    phrase_labels = {
        tuple(license_words(phrase.encode())): label
        for phrase, label in phrases.items()
    }
    if not all(bigram_sets) or not all(phrase_labels):
        raise ValueError(
            "A template needs at least two words, and a phrase at least one."
        )

    parsed_text = map_values(
        text_bytes(),
        _LicenseTextParser(token_ids, phrase_labels).read,
        PARSED_TEXT_SCHEMA,
    )
    parsed_docs = materialize(
        docs.select(row_key().alias("row"), parsed_text.alias("read")).select(
            "row", "read.*"
        )
    )
    blocks = parsed_docs.select("row", inline("blocks"))
    token_sets = [{token_ids[bigram] for bigram in bigrams} for bigrams in bigram_sets]
    label = lit([label for label, _ in labelled_templates]).cast("array<string>")[
        col("template")
    ]
    match = struct("first_word", "n_words", label.alias("label"), "containment")
    template_matches = (
        containment_join(blocks, token_sets, threshold)
        .groupBy("row")
        .agg(sort_array(collect_set(match)).alias("matches"))
    )
    return (
        parsed_docs.join(template_matches, "row", "left")
        .select(
            "row.doc_id",
            "n_words",
            "phrases",
            ifnull("matches", array()).alias("matches"),
        )
        .withColumns({"labels": _license_labels(), "score": _license_score()})
    )


def license_words(text: bytes) -> list[bytes]:
    """Split UTF-8 ``text`` into words, lowercasing ASCII letters."""
    return text.translate(WORD_TRANSLATION_TABLE).split()


@dataclass(frozen=True)
class _LicenseTextParser:
    """Extracts the word count, phrase matches and tokenised blocks from a text.

    Tokens that appear in no template are dropped, since they cannot contribute to an overlap.
    """

    token_ids: dict[tuple[bytes, bytes], int]
    phrases: dict[tuple[bytes, ...], str]

    def read(self, text: bytes) -> tuple[int, list, list]:
        words, blocks = [], []
        for block in map(license_words, BLOCK_END.split(text)):
            if known_bigrams := self.token_ids.keys() & pairwise(block):
                blocks.append(
                    (
                        len(words),
                        len(block),
                        sorted(map(self.token_ids.get, known_bigrams)),
                    )
                )
            words += block
        return len(words), self._places(words), blocks

    def _places(self, words: list[bytes]) -> list[tuple[int, str]]:
        first_words = {phrase[0] for phrase in self.phrases}.intersection(words)
        starts = (
            [pos for pos, word in enumerate(words) if word in first_words]
            if first_words
            else []
        )
        return [
            (pos, label)
            for pos in starts
            for phrase, label in self.phrases.items()
            if tuple(words[pos : pos + len(phrase)]) == phrase
        ]


def _license_labels() -> Column:
    return sort_array(array_union("phrases.label", "matches.label"))


def _license_score() -> Column:
    return greatest(
        (size("phrases") > 0).cast("double"), array_max("matches.containment")
    )
