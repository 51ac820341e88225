"""Parse the id and data fields of logged CAN frames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for unsigned integer literals below 2^63, keyed by base, most common first.
_PREFIXED_NUMBER_PATTERNS = {
    16: r"^0[xX]0*[0-7]?[0-9a-fA-F]{1,15}\z",
    8: r"^0[oO]0*[0-7]{1,21}\z",
    2: r"^0[bB]0*[01]{1,63}\z",
}
_DECIMAL_NUMBER_PATTERN = r"^(?:0|[1-9][0-9]{0,18})\z"
_HEX_PAYLOAD_PATTERN = r"(?s)^..(?:\p{XDigit}\p{XDigit}){0,8}+\z"


def frame_number(can_id: Column | str) -> Column:
    """Parse a frame id in the base indicated by its prefix; null if it is malformed."""
    text = F.trim(can_id)
    digits = F.substr(text, F.lit(3))
    conversions = [
        F.when(text.rlike(pattern), F.conv(digits, base, 10))
        for base, pattern in _PREFIXED_NUMBER_PATTERNS.items()
    ]
    return F.coalesce(
        *conversions, F.when(text.rlike(_DECIMAL_NUMBER_PATTERN), text)
    ).try_cast("bigint")


def payload_digits(can_data: Column | str) -> Column:
    """Return the hex pairs after the two-character prefix; null if the text is malformed."""
    text = F.trim(can_data)
    return F.when(text.rlike(_HEX_PAYLOAD_PATTERN), F.substr(text, F.lit(3)))


def payload_word(digits: Column | str) -> Column:
    """Return a payload as one 64-bit word whose bit ``k`` is bit ``k`` of the frame.

    Loggers write the last byte first, so the digits parse as one integer with no byte swap.
    """
    return F.coalesce(F.conv(digits, 16, -10).cast("bigint"), F.lit(0))


def swap_bytes(column_name: str) -> Column:
    """Reverse the byte order of the named 64-bit column."""
    shifted_bytes = (
        f"shiftleft(shiftright({column_name}, {8 * n}) & 255, {56 - 8 * n})"
        for n in range(8)
    )
    return F.expr(" | ".join(shifted_bytes))
