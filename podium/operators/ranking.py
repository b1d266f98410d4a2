"""Ranks, winners and shares within groups, as window functions.

All three share one window partitioning, so Spark shuffles the rolled-up
standings once and evaluates every rank, the winner and the group totals in
the same stage.  Windows run after the roll-up, where a group holds one row
per country, so no window partition grows with the award rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import safe_ratio


def rank_in_group(df: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Add ``rank_name = 1 + number of rows in the group with a larger measure``.

    ``measures`` maps output rank column to measure column.  Ties share a rank
    and leave gaps; there is no secondary tie-break.  NULL group keys form
    their own group.
    """
    out = df
    for rank_name, measure in measures.items():
        w = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
        out = out.withColumn(rank_name, F.rank().over(w))
    return out


def group_winner(
    df: DataFrame, keys: list[str], rank_col: str, label: str, name: str = "winner"
) -> DataFrame:
    """Label each row with the smallest ``label`` among its group's rank-1 rows."""
    w = Window.partitionBy(*keys)
    return df.withColumn(name, F.min(F.when(F.col(rank_col) == 1, F.col(label))).over(w))


def share_of_group(df: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Add ``share_name = measure / sum(measure) over the group``; NULL when the sum is 0."""
    w = Window.partitionBy(*keys)
    out = df
    for share_name, measure in measures.items():
        out = out.withColumn(share_name, safe_ratio(F.col(measure), F.sum(measure).over(w)))
    return out


def focus_share(is_focus: Column, measure: str) -> Column:
    """Aggregate: the focus rows' sum of ``measure`` over the group's sum (0 share when absent)."""
    focus_sum = F.sum(F.when(is_focus, F.col(measure)).otherwise(F.lit(0)))
    return safe_ratio(focus_sum, F.sum(measure))
