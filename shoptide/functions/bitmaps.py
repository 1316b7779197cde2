"""Indexing helpers for bitmaps stored as rows of 64-bit words."""

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, shiftright

# Default size and hash multiplier for the visitor bitmap.
BITMAP_BITS = 2**29
HASH_MULTIPLIER = 61

MAX_DIGITS = len(str(2**63))
MAX_BITS = 2**52


def bitmap_slot(
    id_column: str, num_bits: int = BITMAP_BITS, multiplier: int = HASH_MULTIPLIER
) -> Column:
    """Map an integer id to a slot: a polynomial hash of its decimal string, modulo ``num_bits``.

    A digit's character code is ``ord('0')`` plus its value, so the polynomial decomposes into a
    weighted sum of the digits plus a constant for each length and sign. This is several times
    faster than iterating over the string and cannot overflow.
    """
    if not 0 < num_bits <= MAX_BITS:
        raise ValueError(f"A bitmap has 1 to {MAX_BITS} bits, not {num_bits}.")
    weights = [
        pow(multiplier, position, num_bits) for position in range(MAX_DIGITS + 1)
    ]
    offsets = list(accumulate(ord("0") * weight for weight in weights))
    signed_offsets = [
        offset + (ord("-") - ord("0")) * weight
        for offset, weight in zip(offsets, weights)
    ]

    def lookup_by_length(constants: list[int]) -> str:
        literals = ", ".join(f"{constant}L" for constant in constants)
        return f"element_at(array({literals}), length(string(`{id_column}`)))"

    digit_terms = (
        f"`{id_column}` div {10**n} % 10 * {weights[n]}" for n in range(MAX_DIGITS)
    )
    constant = f"if(`{id_column}` < 0, {lookup_by_length(signed_offsets)}, {lookup_by_length(offsets)})"
    return expr(f"(abs({' + '.join(digit_terms)}) + {constant}) % {num_bits}")


def word_index(slot: Column) -> Column:
    """Return the index of the 64-bit word that contains ``slot``."""
    return shiftright(slot, 6)


def slot_bit_mask(slot: Column) -> Column:
    """Return a single-bit mask for the position given by the lowest six bits of ``slot``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), slot.bitwiseAND(63).cast("int")
    )
