"""Line-level text cleaning and quality filters on length, repetition and fraction of text removed.

All metrics are computed per row with built-in Spark functions, in O(n log n) time in the text
length. No shuffle is required.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shoptide.llm.documents import (
    evaluate_once,
    split_lines,
    pack_columns,
    unpack_columns,
    text_or_empty,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
NOISE_PATTERN = r"[#*$%&|<>!{}~^=\\]"
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(?:\s|\z)|[。！？]"""
MENU_SEPARATOR_PATTERN = r"[|>›•·]"

# A line containing only one of these labels is treated as web page navigation.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "log in",
    "sign in",
    "sign up",
    "share",
    "read more",
    "click here",
    "back to top",
    "skip to content",
    "contact us",
    "about us",
)

# A short line containing one of these phrases is treated as site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "powered by",
    "lorem ipsum",
)

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class LineRules:
    """Line filtering rules. A line is dropped if it matches any of the following.

    - Navigation: it is one of ``navigation_labels``, or has two or more menu separators and
      averages at most ``menu_entry_chars`` characters per menu entry.
    - Boilerplate: it has at most ``notice_chars`` characters and one of ``boilerplate_phrases``.
    - Punctuation: it has no sentence terminator, or symbols and exclamation marks occur more than
      once and make up more than ``max_noise_share`` of its characters.
    """

    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    menu_entry_chars: int = 30
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    notice_chars: int = 200
    max_noise_share: float = 0.1

    def broken(self, line: Column) -> Column:
        """Return the name of the first rule ``line`` violates, or null if it passes or is blank."""

        def classify_line(line_length: Column) -> Column:
            is_short = line_length <= self.notice_chars
            n_entries = regexp_count(line, lit(MENU_SEPARATOR_PATTERN)) + 1
            is_menu = n_entries >= greatest(lit(3), line_length / self.menu_entry_chars)
            is_nav_label = is_short & line.rlike(
                rf"(?iU)\A\W*+{_build_alternation_pattern(self.navigation_labels)}\W*+\z"
            )
            is_boilerplate = is_short & line.rlike(
                rf"(?i)\b{_build_alternation_pattern(self.boilerplate_phrases)}\b"
            )
            max_noise_chars = greatest(lit(1), line_length * self.max_noise_share)
            is_noisy = regexp_count(line, lit(NOISE_PATTERN)) > max_noise_chars
            return (
                when(~line.rlike(r"\S"), lit(None))
                .when(is_nav_label | is_menu, "navigation")
                .when(is_boilerplate, "boilerplate")
                .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
            )

        return evaluate_once(length(line), classify_line)


def apply_quality_rules(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    max_lost_share: float = 0.4,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the cleaned text, quality metrics for the original text, and a ``kept`` flag.

    - ``clean_text``: the lines that pass all ``rules``. ``broken_rules`` lists the violated rules,
      and ``lost_share`` is the fraction of line characters removed.
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an
      earlier line) and ``n_repeat_words`` (words in a 5-gram that occurs more than once).
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated.
    - ``kept``: not ``base_failed``, and at most ``max_lost_share`` removed. Values exactly at a
      threshold pass.

    Null or empty text gets zero for every metric and is not kept. Each row is evaluated
    independently on its full text, regardless of duplicates or its id. Existing columns with these
    names are overwritten. Empty input produces empty output.
    """
    text = text_or_empty("document.text")
    word_metrics = transform(array(split_words(text)), _word_metrics)
    line_metrics = transform(
        array(split_lines(text)), lambda lines: _line_metrics(lines, rules)
    )
    # Generator output is evaluated once, however many downstream filters reference it.
    metrics_df = (
        pack_columns(docs)
        .select("*", inline(word_metrics))
        .select("*", inline(line_metrics))
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return unpack_columns(
        metrics_df,
        *metrics_df.columns[1:],
        n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
        base_failed=base_failed,
        kept=~base_failed & (col("lost_share") <= max_lost_share),
    )


def _build_alternation_pattern(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _word_metrics(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the ``words`` that belong to a repeated n-gram, comparing n-grams by 64-bit hash."""
    ngram_hashes = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW),
        lambda i: xxhash64(
            *(get(words, i + offset) for offset in range(REPEAT_WINDOW))
        ),
    )

    def count_covered_words(hashes: Column) -> Column:
        indexed = transform(
            hashes, lambda h, i: struct(h.alias("window"), i.alias("at"))
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            evaluate_once(sort_array(indexed), _count_words_in_duplicate_ngrams)
        )

    return when(size(words) <= REPEAT_WINDOW, 0).otherwise(
        evaluate_once(ngram_hashes, count_covered_words)
    )


def _count_words_in_duplicate_ngrams(ordered: Column) -> Column:
    """Count the words covered by duplicate n-grams, given sorted ``(window, at)`` structs."""

    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            get(ordered, index + offset)["window"] for offset in (-1, 1)
        )
        return (ngram["window"] == prev_hash) | (ngram["window"] == next_hash)

    spans = transform(
        F.filter(ordered, is_duplicate),
        lambda ngram: sequence(ngram["at"], ngram["at"] + REPEAT_WINDOW - 1),
    )
    return size(array_distinct(flatten(spans)))


def _line_metrics(lines: Column, rules: LineRules) -> Column:
    def count_chars(line_array: Column) -> Column:
        return length(concat_ws("", line_array))

    def count_duplicates(non_blank_lines: Column) -> Column:
        return (size(non_blank_lines) - size(array_distinct(non_blank_lines))).cast(
            "long"
        )

    def build_metrics(violations: Column) -> Column:
        valid_lines = F.filter(lines, lambda _, i: violations[i].isNull())
        dropped_lines = F.filter(lines, lambda _, i: violations[i].isNotNull())
        return struct(
            evaluate_once(
                F.filter(lines, lambda line: line.rlike(r"\S")), count_duplicates
            ).alias("n_dup_lines"),
            concat_ws("\n", valid_lines).alias("clean_text"),
            sort_array(array_distinct(array_compact(violations))).alias("broken_rules"),
            (count_chars(dropped_lines) / greatest(count_chars(lines), lit(1))).alias(
                "lost_share"
            ),
        )

    return evaluate_once(
        transform(lines, lambda line: rules.broken(line)), build_metrics
    )
