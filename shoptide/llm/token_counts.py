"""Counts the tokens a unigram tokenizer would produce without materializing them.

An Aho-Corasick automaton finds every piece that ends at each character, and a Viterbi pass tracks
only the best score and its token count, so no lattice or backtracking is needed.
"""

import math
import re
from array import array
from collections.abc import Collection, Hashable, Mapping
from itertools import repeat
from operator import itemgetter
from pathlib import Path

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shoptide.llm.tasks import map_values_with_setup, text_bytes

# SentencePiece constants: the space marker, the unknown-character penalty relative to the lowest
# piece score, a user-defined piece's bonus per byte after the first, and the score reset threshold.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
USER_DEFINED_BONUS = 0.1
RESET_SCORE = 100_000.0

# float32 has 23 fraction bits, so sums of multiples of 1/64 are exact up to the reset threshold.
FRACTION_BITS = 23
EXACT_STEPS = 64

WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 40


def count_tokens(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full text's best unigram segmentation.

    Null or empty text has 0 tokens. See ``UnigramCounter`` for tie-breaking. Each row is counted
    independently, regardless of duplicates or its id. Empty input produces empty output.

    ``model_path`` points to a SentencePiece model, read on the driver, that provides the
    normalisation, pieces and scores. A BPE model is also treated as a unigram vocabulary (see
    ``unigram_scores``), so the result only approximates its true token counts.
    """
    model_proto = Path(model_path).read_bytes()

    def build_count_func():
        processor = SentencePieceProcessor(model_proto=model_proto)
        counter = UnigramCounter.of_model(processor)
        return lambda text: counter.count(
            processor.normalize(text.decode(errors="replace"))
        )

    return docs.withColumn(
        "n_tokens", map_values_with_setup(text_bytes(), build_count_func, "bigint")
    )


def unigram_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probability of each non-special piece, or its bonus if it is user-defined.

    The trainer stores user-defined pieces with a score of 0. BPE models store integer ranks as
    scores, so their pieces are scored using Zipf's law, rounded to multiples of 1/64.
    """
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = (
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    )
    scores = {model.id_to_piece(i): model.get_score(i) for i in piece_ids}
    if not all(score.is_integer() for score in scores.values()):
        return {
            p: s or USER_DEFINED_BONUS * (len(p.encode()) - 1)
            for p, s in scores.items()
        }
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -round(EXACT_STEPS * math.log(rank * harmonic_sum)) / EXACT_STEPS
        for rank, piece in enumerate(scores, 1)
    }


def build_word_pattern(pieces: Collection[str], byte_fallback: bool) -> re.Pattern:
    """Build a pre-tokenization regex whose words can be counted and cached individually.

    No token crosses a word boundary. A word starts at a space, unless some piece contains a
    non-leading space. A character that appears in no multi-character piece is its own word, which
    also splits scripts written without spaces. Without ``byte_fallback``, consecutive unknown
    characters form one token, so they stay in the same word.
    """
    multichar_piece_chars = {
        char for piece in pieces if len(piece) > 1 for char in piece
    }
    standalone_chars = {
        piece for piece in pieces if len(piece) == 1
    } - multichar_piece_chars
    if not byte_fallback:
        char_class = f"[^{re.escape(''.join(standalone_chars | {SPACE}))}]"
    elif word_chars := multichar_piece_chars - {SPACE}:
        char_class = f"[{re.escape(''.join(word_chars))}]"
    else:
        char_class = f"[^{SPACE}]"
    if SPACE in pieces and not any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        return re.compile(f"{SPACE}*{char_class}+|{SPACE}+|.", re.DOTALL)
    return re.compile(f"(?:{char_class}|{SPACE})++|.", re.DOTALL)


class UnigramCounter:
    """Token counter that matches SentencePiece's unigram encoder.

    Ties go to the segmentation with the longer final piece. Ties depend on rounding, so scores are
    accumulated as in SentencePiece: in float32, across the whole text, resetting to 0 once the
    magnitude exceeds ``RESET_SCORE``. A character that is not itself a piece may be treated as
    unknown. With ``byte_fallback`` it counts as one token per UTF-8 byte; otherwise consecutive
    unknown characters count as one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        float32_scores = array("f", scores.values())
        # Match in reverse to order pieces by start position, which is how the encoder tries them.
        self._reversed_pieces = ahocorasick.Automaton()
        for piece, score in zip(scores, float32_scores):
            self._reversed_pieces.add_word(piece[::-1], (len(piece), score, True))
        self._reversed_pieces.make_automaton()
        float32_scores.append(min(float32_scores) - UNKNOWN_PENALTY)
        self._unknown = (1, float32_scores[-1], False)
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._longest_piece = max(map(len, scores))
        self._steepest_step = max(map(abs, float32_scores)) + 1
        self._sums_round = not all(
            (score * EXACT_STEPS).is_integer() for score in float32_scores
        )
        self._unreached = array("f", [-math.inf]) if self._sums_round else [-math.inf]
        self._byte_fallback = byte_fallback
        self._words = build_word_pattern(scores, byte_fallback).findall
        self._remembered: dict[Hashable, tuple[int, float]] = {}

    @classmethod
    def of_model(cls, model: SentencePieceProcessor) -> "UnigramCounter":
        """Create a counter from the non-special pieces of a SentencePiece ``model``."""
        byte_fallback = any(map(model.is_byte, range(model.get_piece_size())))
        return cls(unigram_scores(model), byte_fallback)

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``, which must already be normalised."""
        get_cached = self._remembered.get
        words = self._words(text)
        if not self._sums_round:
            return sum(
                [
                    (get_cached(word) or self._count_new(word, word, 0.0))[0]
                    for word in words
                ]
            )
        n_tokens, score = 0, 0.0
        for word in words:
            start_score = self._stand_in(score, len(word) * self._steepest_step)
            count, end_score = get_cached((word, start_score)) or self._count_new(
                (word, start_score), word, start_score
            )
            n_tokens = n_tokens + count
            score = score - start_score + end_score
        return n_tokens

    @staticmethod
    def _stand_in(score: float, max_delta: float) -> float:
        """Map ``score`` to one of a few canonical values that round the same within ``max_delta``.

        Between consecutive powers of two, only the accumulator's least significant bit affects
        rounding. Scores near a power of two or the reset threshold are returned unchanged.
        """
        upper_bound = 2.0 ** math.frexp(score)[1]
        canonical = 0.75 * upper_bound + -score % (upper_bound / 2**FRACTION_BITS)
        in_safe_range = upper_bound / 2 + max_delta < -score and max(
            -score, canonical
        ) + max_delta < min(upper_bound, RESET_SCORE)
        return -canonical if in_safe_range else score

    def _count_new(
        self, cache_key: Hashable, word: str, start_score: float
    ) -> tuple[int, float]:
        result = self._viterbi(word, start_score)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self._remembered) >= WORD_CACHE_SIZE:
                self._remembered.clear()
            self._remembered[cache_key] = result
        return result

    def _viterbi(self, word: str, start_score: float) -> tuple[int, float]:
        """Return the best path's token count and final score, starting from ``start_score``."""
        # Index i is the position in the word just before reversed_word[i]; -1 is the word's end.
        reversed_word = word[::-1]
        n_positions = len(word) + 1
        best_scores = self._unreached * n_positions
        counts = [0] * n_positions
        unknown_ends = set()
        best_scores[-2] = start_score
        matches = list(self._reversed_pieces.iter(reversed_word))
        if not self._characters.issuperset(word):
            unknown_positions = (
                i for i, c in enumerate(reversed_word) if c not in self._characters
            )
            matches = sorted(
                [*matches, *zip(unknown_positions, repeat(self._unknown))],
                key=itemgetter(0),
            )
        for start, (length, score, is_piece) in reversed(matches):
            if abs(prefix_score := best_scores[start]) > RESET_SCORE:
                for i in range(max(start - self._longest_piece, -1), start + 1):
                    best_scores[i] -= prefix_score
                prefix_score = 0.0
            end = start - length
            if prefix_score + score <= (previous_best := best_scores[end]):
                continue
            best_scores[end] = prefix_score + score
            # Storing rounds the sum to float32. If that causes a tie, keep the earlier-starting piece.
            if best_scores[end] == previous_best:
                continue
            if is_piece:
                counts[end] = counts[start] + 1
            elif self._byte_fallback:
                counts[end] = counts[start] + len(reversed_word[start].encode())
            else:
                counts[end] = counts[start] + (start not in unknown_ends)
                unknown_ends.add(end)
        return counts[-1], best_scores[-1]
