"""Bitsets that store integers from 0 to 62, such as the days of a month, in a single bigint.

``bit_or`` unions bitsets within each task, which avoids the extra shuffle of a distinct count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, call_function, getbit, length, lit


def of(value: Column) -> Column:
    """Return a bitset containing only ``value``."""
    return call_function("shiftleft", lit(1).cast("bigint"), value)


def size(bitset: Column | str) -> Column:
    """Return the number of set bits."""
    return bit_count(bitset).cast("bigint")


def contains(bitset: Column | str, value: Column) -> Column:
    """Return whether the bitset contains ``value``."""
    return getbit(bitset, value) == 1


def highest_set_bit(bitset: Column | str) -> Column:
    """Return the largest value in a non-empty bitset."""
    return length(F.bin(bitset)) - 1
