"""Visitor-bitmap offset hash.

A visitor id is written as decimal text and hashed character by character:
``h = 0``, then for each character ``c`` in order ``h = (h * 61 + code(c)) mod bits``.
``bits`` is the bitmap size (a power of two, 2^29 by default).

The Horner loop expands to ``sum(code(c_j) * 61^j) mod bits`` with ``j`` counted
from the rightmost character. For a non-negative id the character ``j`` places
from the right is the digit ``(id div 10^j) mod 10``, present when
``id >= 10^j`` (the last digit always is). That turns the loop into a fixed sum
of 19 integer terms that Spark compiles into generated code, instead of a
per-row string split and lambda. Negative ids (a leading '-') take the literal
character loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MULTIPLIER = 61
DEFAULT_BITS = 1 << 29
_MAX_DIGITS = 19  # a BIGINT has at most 19 decimal digits


def _check_bits(bits: int) -> None:
    if bits <= 0 or bits & (bits - 1):
        raise ValueError("bits must be a power of two")


def bitmap_offset_text(text: Column | str, bits: int = DEFAULT_BITS) -> Column:
    """Offset of arbitrary text by the literal character loop."""
    _check_bits(bits)
    t = F.col(text) if isinstance(text, str) else text
    return F.aggregate(
        F.split(t, ""), F.lit(0).cast("long"),
        lambda h, c: F.pmod(h * MULTIPLIER + F.ascii(c), F.lit(bits)))


def bitmap_offset(user_id: Column | str, bits: int = DEFAULT_BITS) -> Column:
    """Bitmap offset of an integral id's decimal text, in ``[0, bits)``. NULL stays NULL."""
    _check_bits(bits)
    uid = (F.col(user_id) if isinstance(user_id, str) else user_id).cast("long")
    total = F.lit(0).cast("long")
    for j in range(_MAX_DIGITS):
        shifted = uid if j == 0 else F.call_function("div", uid, F.lit(10 ** j))
        term = (F.pmod(shifted, F.lit(10)) + F.lit(48)) * F.lit(pow(MULTIPLIER, j, bits))
        total = total + (term if j == 0 else F.when(uid >= F.lit(10 ** j), term).otherwise(F.lit(0)))
    return F.when(uid < 0, bitmap_offset_text(uid.cast("string"), bits)).otherwise(
        F.pmod(total, F.lit(bits)))
