"""Rows picked by a list of ids without moving the rows.

A join on ids would shuffle whole texts once the list is too long to copy to every task.
Here the list becomes a bitmap of fixed size, which says "not listed" for sure and
"listed" with few errors. The ids it is wrong about make the next bitmap, the errors of
that one the next, and so on until none is left. Only ids are shuffled on the way, and
each row is then judged by looking it up in a few small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.sources.storage import cut_lineage

#: Bits of a bitmap, kept as 64 bits a row: 262,144 rows at most, whatever the number of ids.
BITMAP_BITS = 1 << 24
#: Bitmaps in a row before an ordinary join takes over. Lists of up to about ten million ids need six or fewer.
MOST_BITMAPS = 12


def _place(id_col: Column, number: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(number), id_col), F.lit(BITMAP_BITS))


def _bitmap(ids: DataFrame, number: int) -> DataFrame:
    place = _place(F.col("id"), number)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))
    cells = ids.select(F.shiftright(place, 6).alias(f"cell{number}"), bit.alias("bit"))
    return cut_lineage(cells.groupBy(f"cell{number}").agg(F.bit_or("bit").alias(f"bits{number}")))


def _looked_up(rows: DataFrame, id_col: Column, bitmap: DataFrame, number: int) -> DataFrame:
    """``rows`` with a column ``hit<number>``."""
    place = _place(id_col, number)
    bit = F.call_function("shiftright", F.col(f"bits{number}"), (place % 64).cast("int")).bitwiseAND(F.lit(1))
    joined = rows.join(F.broadcast(bitmap), F.shiftright(place, 6) == F.col(f"cell{number}"), "left")
    return joined.withColumn(f"hit{number}", F.coalesce(bit == 1, F.lit(False))).drop(f"cell{number}", f"bits{number}")


def rows_by_id(docs: DataFrame, ids: DataFrame, listed: bool, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in the column ``id`` of ``ids`` (``listed``), or those whose id is not.

    Rows without an id are never listed. Repeated ids, empty tables and any other columns
    are fine.
    """
    wanted = cut_lineage(ids.select("id").where("id is not null").distinct())
    others = cut_lineage(docs.select(F.col(id_col).alias("id")).join(wanted, "id", "left_anti").distinct())
    sides, bitmaps = [wanted, others], []
    while True:
        number = len(bitmaps)
        bitmaps.append(_bitmap(sides[number % 2], number))
        wrong = _looked_up(sides[(number + 1) % 2], F.col("id"), bitmaps[-1], number).where(f"hit{number}").select("id")
        sides[(number + 1) % 2] = wrong = cut_lineage(wrong)
        if wrong.isEmpty():
            break
        if len(bitmaps) == MOST_BITMAPS:
            return docs.join(wanted.withColumnRenamed("id", id_col), id_col, "left_semi" if listed else "left_anti").select(docs.columns)
    # An id belongs to the side of the last bitmap in a row that has it; before the first, to those not listed.
    found = F.lit(len(bitmaps) % 2 == 1)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    for number in reversed(range(len(bitmaps))):
        rows = _looked_up(rows, F.col("row")[id_col], bitmaps[number], number)
        found = F.when(F.col(f"hit{number}"), found).otherwise(F.lit(number % 2 == 1))
    return rows.where(found == listed).select("row.*")
