"""Byte-level BPE encoding and decoding using tiktoken and a local ranks file."""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from shoptide.llm.documents import pack_columns, unpack_columns
from shoptide.llm.tasks import map_values_with_setup, text_bytes

# The published pre-tokenization pattern for these vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Safe split points: no pre-token extends from a non-whitespace character into whitespace, and
# SPLIT_PATTERN has no lookbehind.
CHUNK_BOUNDARY_PATTERN = re.compile(r"\S(?=[ \t\r\n])")

CHUNK_CHARS = 32_768


def encode_texts(
    docs: DataFrame, ranks_path: str | Path, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Add or replace ``token_ids`` (an empty array for null or empty text) and ``n_tokens``.

    ``ranks_path`` is read on the driver. Special tokens are encoded as ordinary text. Long texts
    are encoded in chunks of about ``chunk_chars`` characters, which does not affect the token IDs.
    Invalid UTF-8 bytes are replaced with U+FFFD. Rows are encoded independently, regardless of
    duplicates or document IDs. Empty input produces an empty result.
    """
    ranks = Path(ranks_path).read_bytes()
    token_ids = map_values_with_setup(
        text_bytes(), lambda: ByteBpeTokenizer(ranks, chunk_chars).encode, "array<int>"
    )
    return docs.withColumn("token_ids", token_ids).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


def decode_tokens(df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode ``token_ids`` to raw bytes, adding or replacing the ``decoded`` column.

    A token slice may end mid-character, so the bytes may not be valid UTF-8. The result is null if
    the array is null or contains a null or out-of-vocabulary ID.
    """
    ranks = Path(ranks_path).read_bytes()
    decoded = map_values_with_setup(
        col("token_ids"), lambda: ByteBpeTokenizer(ranks).decode, "binary"
    )
    return df.withColumn("decoded", decoded)


def encode_and_decode(
    docs: DataFrame, ranks_path: str | Path, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` in one UDF, with the same edge-case handling.

    Chaining the two starts two Python workers per task, each with its own copy of the vocabulary.
    A single worker needs less memory, but cannot take advantage of a spare core.
    """
    ranks = Path(ranks_path).read_bytes()
    round_trip = map_values_with_setup(
        text_bytes(),
        lambda: ByteBpeTokenizer(ranks, chunk_chars).round_trip,
        "struct<token_ids: array<int>, decoded: binary>",
    )
    return unpack_columns(
        pack_columns(docs, both=round_trip),
        token_ids=col("both.token_ids"),
        n_tokens=size("both.token_ids").cast("long"),
        decoded=col("both.decoded"),
    )


class ByteBpeTokenizer:
    """Tokenizer built from a ranks file with one Base64-encoded token and its ID per line."""

    def __init__(self, ranks_data: bytes, chunk_chars: int = CHUNK_CHARS):
        fields = ranks_data.split()
        self._ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        self._chunk_chars = chunk_chars
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._unsplit: tiktoken.Encoding | None = None

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 ``text`` as token IDs."""
        chunks = split_into_chunks(text.decode(errors="replace"), self._chunk_chars)
        return np.concatenate(
            [self._encode_chunk(chunk) for chunk in chunks], dtype=np.int32
        )

    def decode(self, token_ids: np.ndarray | None) -> bytes | None:
        """Decode ``token_ids`` to bytes, or return None if any ID is not in the vocabulary."""
        if token_ids is None or not (token_ids >= 0).all():
            return None
        try:
            return self._splitting.decode_bytes(token_ids.astype(np.int64).tolist())
        except (KeyError, OverflowError):
            return None

    def round_trip(self, text: bytes) -> tuple[np.ndarray, bytes | None]:
        """Return the token IDs of UTF-8 ``text`` and the bytes they decode to."""
        token_ids = self.encode(text)
        return token_ids, self.decode(token_ids)

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._chunk_chars:
            return self._splitting.encode_to_numpy(chunk, disallowed_special=())
        # A very long run overflows the stack in tiktoken's regex engine, so pre-tokenize it here.
        self._unsplit = self._unsplit or self._encoding("(?s).+")
        pieces = (match[0] for match in regex.finditer(SPLIT_PATTERN, chunk))
        token_ids = (
            token for piece in pieces for token in self._unsplit.encode_ordinary(piece)
        )
        return np.fromiter(token_ids, np.int32)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def split_into_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Yield chunks of ``text``, splitting at the first safe boundary after ``chunk_chars`` characters."""
    start = 0
    while boundary := CHUNK_BOUNDARY_PATTERN.search(text, start + chunk_chars):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]
