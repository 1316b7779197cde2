"""Language-independent surface features that distinguish prose from low-quality text."""

import math
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np

# Byte classes whose relative frequencies are features: broad classes, then each punctuation mark.
BYTE_CLASSES = [
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t",
    b"\n",
    b"#$%&*+<=>@\\^_`{|}~",
    *(mark.encode() for mark in punctuation),
]
BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in BYTE_CLASSES], float
)

SENTENCE_ENDS = (b".", b"?", b'."')
SHORT_WORD, LONG_WORD = 3, 20
NGRAM_SIZES = (1, 2, 4)


def quality_features(text: bytes) -> np.ndarray:
    """Return character, word and line ratios plus length features, each roughly between 0 and 1.

    Each ratio's square root is also included, so a linear model can detect small amounts of noise.
    """
    words = text.split()
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ratios = np.concatenate(
        [
            BYTE_CLASS_MATRIX @ byte_counts / max(len(text), 1),
            _word_ratios(words),
            _line_ratios(text),
        ]
    )
    length_features = [math.log1p(len(words)) / 10, 1 / math.sqrt(1 + len(words))]
    return np.concatenate([ratios, np.sqrt(ratios), length_features])


def _word_ratios(words: list[bytes]) -> np.ndarray:
    """Return the ratios of short words, long words, consecutive repeats and duplicate n-grams."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ngram_hashes = np.fromiter(map(hash, words), np.int64, len(words))
    masks = [
        lengths <= SHORT_WORD,
        lengths >= LONG_WORD,
        ngram_hashes[1:] == ngram_hashes[:-1],
    ]
    for size in NGRAM_SIZES:
        sorted_hashes = np.sort(ngram_hashes)
        masks.append(sorted_hashes[1:] == sorted_hashes[:-1])
        ngram_hashes = (
            ngram_hashes[:-size] * (1_000_001 + 2 * size) + ngram_hashes[size:]
        )
    return np.array([np.count_nonzero(mask) for mask in masks]) / max(len(words), 1)


def _line_ratios(text: bytes) -> np.ndarray:
    """Return the fractions of bytes in sentence-terminated lines and in duplicate lines."""
    lines = text.splitlines()
    sentence_bytes = sum(len(line) for line in lines if line.endswith(SENTENCE_ENDS))
    duplicate_bytes = sum(map(len, lines)) - sum(map(len, set(lines)))
    return np.array([sentence_bytes, duplicate_bytes]) / max(len(text), 1)
