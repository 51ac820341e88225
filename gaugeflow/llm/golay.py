"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The code is perfect: each 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. After a single bit flip, the word decodes to the same codeword or one of only five others.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def nearby_codewords(word: Column) -> Column:
    """Return the codeword index ``word`` decodes to, then those reachable by a single bit flip."""
    # Send the table to the JVM as one string literal in a single call; the optimizer splits it once.
    correction_table = F.split(
        F.lit(";".join(",".join(map(str, row)) for row in _build_correction_table())),
        ";",
    )
    parity_masks = [
        sum((_syndrome(1 << bit) >> check_bit & 1) << bit for bit in range(WORD_BITS))
        for check_bit in range(_CHECK_BITS)
    ]
    syndrome = sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << i)
        for i, mask in enumerate(parity_masks)
    )
    corrections = F.split(correction_table[syndrome], ",").cast("array<bigint>")
    return F.transform(
        corrections, lambda mask: F.shiftright(word, _CHECK_BITS).bitwiseXOR(mask)
    )


def _syndrome(word: int) -> int:
    for shift in reversed(range(INDEX_BITS)):
        if word >> shift + _CHECK_BITS & 1:
            word ^= _GENERATOR_POLYNOMIAL << shift
    return word


@cache
def _build_correction_table() -> list[list[int]]:
    """Map each syndrome to XOR masks that turn a word's top 12 bits into nearby codeword indices."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = [
        sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)
    ]
    error_by_syndrome = {_syndrome(error): error for error in error_patterns}
    flips = [(flip, _syndrome(flip)) for flip in [0, *bit_masks]]
    return [
        list(
            dict.fromkeys(
                (flip ^ error_by_syndrome[syndrome ^ flip_syndrome]) >> _CHECK_BITS
                for flip, flip_syndrome in flips
            )
        )
        for syndrome in range(1 << _CHECK_BITS)
    ]
