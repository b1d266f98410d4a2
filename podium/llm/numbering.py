"""Gapless numbers within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


BLOCK_ROWS = 100_000
"""Rows aimed at in each separately numbered block."""


def number_within(rows: DataFrame, group: str, spread: Column, into: str) -> DataFrame:
    """Append bigint ``into``: 0, 1, 2, ... within each value of ``group``.

    ``rows`` must be a stored table, as it is read twice; ``spread`` is a hash that
    deals rows into blocks.  Blocks are counted, offset by the blocks before them
    in their group and numbered on their own; their number follows the row count.
    Which of two rows comes first is unspecified.
    """
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    dealt = rows.withColumn("_block", F.pmod(spread, F.lit(blocks)))
    if blocks == 1:
        offsets = dealt.withColumn("_before", F.lit(0))
    else:
        counts = dealt.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"))
        before = F.sum("_n").over(Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
        offsets = dealt.join(counts.select(group, "_block", F.coalesce(before, F.lit(0)).alias("_before")), [group, "_block"])
    place = F.row_number().over(Window.partitionBy(group, "_block").orderBy(spread))
    return offsets.withColumn(into, (F.col("_before") + place - 1).cast("bigint")).drop("_block", "_before")


