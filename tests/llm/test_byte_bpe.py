"""Tests for byte-level BPE, using tiktoken on unchunked text as the reference."""

import base64
import random
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken

from shoptide.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpeTokenizer,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from shoptide.llm.queries import BPE_RANKS, bpe_round_trips
from shoptide.llm.tasks import tokenizer_file
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    collect_multiset,
    build_document_rows,
    physical_plan,
)
from tests.support import collect_sorted, write_parquet


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file(BPE_RANKS)


@pytest.fixture(scope="module")
def whole(ranks) -> tiktoken.Encoding:
    lines = map(bytes.split, ranks.read_bytes().splitlines())
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    )


def test_query_hashes_token_ids_and_decoded_text(spark, tmp_path, whole):
    write_parquet(
        tmp_path / "documents.parquet",
        DOCUMENT_SCHEMA,
        build_document_rows(EDGE_CASE_ROWS),
    )
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = whole.encode_ordinary(text or "")
        digests = (
            sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), text or "")
        )
        expected[doc_id, len(ids), *digests] += 1
    assert collect_multiset(bpe_round_trips(spark, str(tmp_path)), "*") == expected


@pytest.mark.parametrize("chunk_chars", [0, 3, 20])
def test_chunking_preserves_token_ids(ranks, whole, chunk_chars):
    rng = random.Random(0)
    tokenizer = ByteBpeTokenizer(ranks.read_bytes(), chunk_chars)
    fragments = [
        *"   \n\n\t\r\x1c\x85\u00a0\u2003'.,!7é漢😀",
        "the",
        "'s",
        "'ll",
        "42",
        "\r\n",
    ]
    for _ in range(500):
        text = "".join(rng.choices(fragments, k=40))
        assert tokenizer.encode(text.encode()).tolist() == whole.encode_ordinary(text)


@pytest.mark.parametrize("unit", [b" ", b"ab"])
def test_long_text_without_safe_split_point_round_trips(ranks, unit):
    tokenizer = ByteBpeTokenizer(ranks.read_bytes())
    text = unit * (1_200_000 // len(unit)) + b"!"
    assert tokenizer.decode(tokenizer.encode(text)) == text


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, ranks, whole):
    partial_utf8_id = whole.encode_single_token(b"\xc3")
    id_arrays = [[partial_utf8_id], [], None, [1, None], [-1], [9_999_999]]
    df = spark.createDataFrame(
        list(enumerate(id_arrays)), "id int, token_ids array<int>"
    )
    decoded = collect_sorted(decode_tokens(df.coalesce(1), ranks), "id", "decoded")
    assert [value for _, value in decoded] == [b"\xc3", b"", None, None, None, None]


def test_handles_conflicting_columns_and_empty_input(odd_docs, no_docs, ranks):
    def round_trip(docs) -> Counter:
        return collect_multiset(
            decode_tokens(encode_texts(docs, ranks), ranks), "doc_id", "decoded"
        )

    assert round_trip(odd_docs) == Counter(
        (i, (text or "").encode()) for i, text in EDGE_CASE_ROWS
    )
    assert not round_trip(no_docs)


def test_encode_and_decode_uses_one_python_eval_and_matches_separate_steps(
    odd_docs, no_docs, ranks, capsys
):
    def collect_results(df) -> Counter:
        ids = df["token_ids"].cast("string")
        return collect_multiset(
            df.select("doc_id", ids, "n_tokens", "decoded", "document"), "*"
        )

    fused_df = encode_and_decode(odd_docs, ranks)
    assert physical_plan(fused_df, capsys).count("ArrowEvalPython") == 1
    assert collect_results(fused_df) == collect_results(
        decode_tokens(encode_texts(odd_docs, ranks), ranks)
    )
    assert not collect_multiset(encode_and_decode(no_docs, ranks), "decoded")
