"""A screen of fixed size that keeps rows apart from those that can't matter.

Before whole rows are shuffled, a bit table of 16 MB tells which of them can have a wanted
hash. It never misses a wanted row. The more hashes are wanted, the more others pass as well,
so a very large job moves more rows, but its result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
#: Bits that Spark's bitmap functions put into one value.
PAGE = 1 << 15


def screened(rows: DataFrame, hashed: Column, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``_wanted``: whether ``hashed`` may be in ``wanted``, whose only column holds 64-bit hashes.

    The bit table has at most BITS / PAGE rows, so it can be broadcast however many hashes are wanted.
    """
    place = F.pmod(F.col(wanted.columns[0]), F.lit(BITS))
    table = wanted.groupBy(F.floor(place / PAGE).alias("_page")).agg(F.bitmap_construct_agg(place % PAGE).alias("_bits"))
    own = F.pmod(hashed, F.lit(BITS))
    byte = F.substring(table["_bits"], (own % PAGE / 8).cast("int") + 1, F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (own % 8).cast("int"))
    return rows.join(F.broadcast(table), F.floor(own / PAGE) == table["_page"], "left").select(
        *(rows[name] for name in rows.columns), (F.coalesce(bit, F.lit(0)) == 1).alias("_wanted"))
