"""Bitmaps that store sets of counter values as 64-bit words.

Row and sequence numbers are dense, so grouping by word lets each task pre-aggregate 64 values, and any
duplicates, into one row before the shuffle. Distinct counts and gaps stay exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FULL_WORD = -1


def word_index(value: Column) -> Column:
    """Return the index of the 64-bit word that contains ``value``."""
    return F.shiftright(value, 6)


def _bit_mask(value: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def bitmap_agg(value: Column) -> Column:
    """Aggregate the values of one word into a bitmap with a bit set for each distinct value."""
    return F.bit_or(_bit_mask(value))


def has_bit(bitmap: Column, value: Column) -> Column:
    """Return whether ``value`` is set in its word's ``bitmap``; false if the bitmap is null."""
    return F.coalesce(bitmap.bitwiseAND(_bit_mask(value)) != 0, F.lit(False))


def bitmap_to_ranges(word: Column, bitmap: Column) -> Column:
    """Return the maximal ranges of consecutive values in a word as an array of ``(low, high)`` structs."""

    def decode_values(mask: Column) -> Column:
        positions = F.filter(
            F.sequence(F.lit(0), F.lit(63)),
            lambda position: F.getbit(mask, position) == 1,
        )
        return F.transform(positions, lambda position: word * 64 + position)

    def make_range(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    lows = decode_values(bitmap.bitwiseAND(F.bitwise_not(F.shiftleft(bitmap, 1))))
    highs = decode_values(
        bitmap.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bitmap, 1)))
    )
    return F.when(
        bitmap == _FULL_WORD, F.array(make_range(word * 64, word * 64 + 63))
    ).otherwise(F.zip_with(lows, highs, make_range))
