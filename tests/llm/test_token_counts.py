"""Tests comparing unigram token counts with the SentencePiece encoder."""

import random
import struct
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from shoptide.llm.queries import PIECE_MODEL, unigram_token_counts
from shoptide.llm.tasks import tokenizer_file
from shoptide.llm.token_counts import (
    UnigramCounter,
    count_tokens,
    unigram_scores,
    build_word_pattern,
)
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset
from tests.support import connect_duckdb

# SentencePiece enum values for piece types.
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


def build_unigram_model(
    scores: dict[str, float], byte_fallback: bool
) -> SentencePieceProcessor:
    """Build a whitespace-preserving unigram model by encoding the piece scores as a protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [encode_piece("<unk>", 0, UNKNOWN)]
    pieces += [
        encode_piece(piece, score, NORMAL if score else USER_DEFINED)
        for piece, score in scores.items()
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)
    ]
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    return SentencePieceProcessor(
        model_proto=b"".join([*pieces, trainer_spec, encode_field(3, b"\x20\x00")])
    )


@pytest.fixture(scope="module")
def published() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))


@pytest.fixture(scope="module")
def encoder(published) -> SentencePieceProcessor:
    return build_unigram_model(unigram_scores(published), byte_fallback=True)


def test_unigram_token_counts_match_encoder(spark, tiny_dir, encoder, published):
    documents = (
        connect_duckdb(tiny_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    actual = dict(unigram_token_counts(spark, tiny_dir).collect())
    assert actual == {doc_id: len(encoder.encode(text)) for doc_id, text in documents}
    bpe_token_count = sum(len(published.encode(text)) for _, text in documents)
    assert sum(actual.values()) == pytest.approx(bpe_token_count, rel=0.05)


def test_count_tokens_handles_edge_cases_and_empty_input(odd_docs, no_docs, encoder):
    model_path = tokenizer_file(PIECE_MODEL)
    expected = Counter(
        (doc_id, len(encoder.encode(text or ""))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        collect_multiset(count_tokens(odd_docs, model_path), "doc_id", "n_tokens")
        == expected
    )
    assert not collect_multiset(count_tokens(no_docs, model_path), "n_tokens")


@pytest.mark.parametrize("seed", range(40))
def test_counts_match_encoder_for_ties_and_unknown_characters(seed):
    rng = random.Random(seed)
    suffix_chars = "abé▁" if seed % 4 == 0 else "abé"
    suffixes = (rng.choices(suffix_chars, k=rng.randint(0, 3)) for _ in range(30))
    pieces = ["▁", *(rng.choice("abé▁") + "".join(suffix) for suffix in suffixes)]
    scores = {piece: -rng.randint(1, 5) / 2 for piece in pieces}
    model = build_unigram_model(scores, byte_fallback=seed % 3 == 0)
    counter = UnigramCounter.of_model(model)
    for _ in range(200):
        text = "".join(rng.choices("aaabbbéé 漢", k=rng.randint(0, 14)))
        assert counter.count(model.normalize(text)) == len(model.encode(text)), text


@pytest.mark.parametrize("seed", range(12))
def test_near_tie_rounding_matches_encoder_across_text_lengths(seed):
    rng = random.Random(seed)
    scores = {character: -rng.uniform(1, 6) for character in "▁abé"}
    for _ in range(25):
        suffix = rng.choices("abé▁" if seed % 4 == 0 else "abé", k=rng.randint(1, 3))
        piece = rng.choice("abé▁") + "".join(suffix)
        scores[piece] = sum(map(scores.get, piece)) + rng.choice(
            [0, 1e-5, -1e-4, 1e-3, -4e-3]
        )
    model = build_unigram_model(scores, byte_fallback=seed % 3 == 0)
    counter = UnigramCounter.of_model(model)
    for length in (10, 100, 1000, 10_000, 70_000):
        text = "".join(rng.choices("aaaabbbbéé  漢", k=length))
        assert counter.count(model.normalize(text)) == len(model.encode(text)), length


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize(
    "longer", [[], ["▁▁"], ["▁a", "ab", "b-", "]^", "é\\"], ["a▁", "aé"]]
)
@pytest.mark.parametrize("unit", [0.5, 0.7])
def test_counts_match_encoder_for_characters_outside_multichar_pieces(
    byte_fallback, longer, unit
):
    rng = random.Random(0)
    scores = {piece: -unit * rng.randint(1, 9) for piece in [*"▁ab-漢字", *longer]}
    model = build_unigram_model(scores, byte_fallback)
    counter = UnigramCounter(scores, byte_fallback)
    for length in (*range(60), 40_000):
        text = "".join(rng.choices("aabb  é-]^\\漢字語\n", k=length))
        assert counter.count(model.normalize(text)) == len(model.encode(text)), text[
            :60
        ]


def test_word_pattern_splits_unspaced_text_at_guaranteed_token_boundaries():
    pieces = ["▁", "漢", "字", "日本"]
    text = "▁漢字日本語語"
    assert build_word_pattern(pieces, True).findall(text) == [
        "▁",
        "漢",
        "字",
        "日本",
        "語",
        "語",
    ]
    assert build_word_pattern(pieces, False).findall(text) == [
        "▁",
        "漢",
        "字",
        "日本語語",
    ]


def test_user_defined_piece_score_bonus_matches_encoder():
    rng = random.Random(0)
    user_defined = dict.fromkeys(["a", "é", "ab", "bé", "éa", "aab", "baba", "ééb"], 0)
    model = build_unigram_model(
        {"▁": -1.1, "b": -0.07, "bb": -0.05, "▁a": -1.05} | user_defined, False
    )
    counter = UnigramCounter.of_model(model)
    for length in (*range(100), 50_000):
        text = "".join(rng.choices("aaabbbéé ", k=length))
        assert counter.count(model.normalize(text)) == len(model.encode(text)), text


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {"a": -1, "b": -1, "c": -9, "d": -1, "abc": -2, "cd": -1}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


def test_counts_very_long_word_without_truncation():
    assert (
        UnigramCounter({"a": -1, "aaa": -1}, byte_fallback=False).count("a" * 300_001)
        == 100_001
    )
