"""Runs of consecutive editions (streaks and droughts).

A season's editions are the distinct years that have any medal row in that
season, numbered in order.  A country's presence becomes a set of edition
numbers; a streak is a maximal run of consecutive numbers and a drought a
maximal gap after its first edition.  Both are found with window functions
partitioned by country and season, where a partition holds at most one row
per edition of that season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SEASON = "season"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL equals NULL (a NULL season is a season)."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def edition_numbers(presence: DataFrame, time_col: str = "year") -> DataFrame:
    """Number each season's distinct years 1, 2, ... in ascending order.

    One row per season and year; the set is bounded by the edition calendar.
    """
    distinct_years = presence.select(_SEASON, time_col).distinct()
    w = Window.partitionBy(_SEASON).orderBy(time_col)
    return distinct_years.withColumn("idx", F.row_number().over(w)).withColumn(
        "last_idx", F.max("idx").over(Window.partitionBy(_SEASON))
    )


def numbered_presence(presence: DataFrame, entity: str, time_col: str = "year") -> DataFrame:
    """Distinct (entity, season, year) rows with the year's edition number."""
    numbers = edition_numbers(presence, time_col)
    rows = presence.select(entity, _SEASON, time_col).distinct()
    return _null_safe_join(rows, numbers, [_SEASON, time_col])


def _earliest_longest(runs: DataFrame, entity: str, length: str) -> DataFrame:
    """Per entity and season, the longest run; the earliest among equally long ones."""
    w = Window.partitionBy(entity, _SEASON).orderBy(F.desc(length), F.asc("first_year"))
    return runs.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def longest_streaks(presence: DataFrame, entity: str = "country", time_col: str = "year") -> DataFrame:
    """Longest run of consecutive editions with a row, per entity and season."""
    rows = numbered_presence(presence, entity, time_col)
    w = Window.partitionBy(entity, _SEASON).orderBy("idx")
    islands = rows.withColumn("_grp", F.col("idx") - F.row_number().over(w))
    runs = islands.groupBy(entity, _SEASON, "_grp").agg(
        F.count(F.lit(1)).cast("int").alias("streak"),
        F.min(time_col).alias("first_year"),
        F.max(time_col).alias("last_year"),
    )
    best = _earliest_longest(runs, entity, "streak")
    return best.select(entity, _SEASON, "streak", "first_year", "last_year")


def longest_droughts(presence: DataFrame, entity: str = "country", time_col: str = "year") -> DataFrame:
    """Longest run of consecutive editions without a row after the entity's first one.

    A gap reaching the season's last edition counts.  Entities with no gap
    have no row.
    """
    numbers = edition_numbers(presence, time_col)
    rows = numbered_presence(presence, entity, time_col)
    w = Window.partitionBy(entity, _SEASON).orderBy("idx")
    gaps = (
        rows.withColumn("_next", F.coalesce(F.lead("idx").over(w), F.col("last_idx") + 1))
        .withColumn("drought", (F.col("_next") - F.col("idx") - 1).cast("int"))
        .filter(F.col("drought") > 0)
        .select(
            entity,
            _SEASON,
            "drought",
            (F.col("idx") + 1).alias("start_idx"),
            (F.col("_next") - 1).alias("end_idx"),
        )
    )
    starts = numbers.select(
        F.col(_SEASON), F.col("idx").alias("start_idx"), F.col(time_col).alias("first_year")
    )
    ends = numbers.select(
        F.col(_SEASON), F.col("idx").alias("end_idx"), F.col(time_col).alias("last_year")
    )
    located = _null_safe_join(_null_safe_join(gaps, starts, [_SEASON, "start_idx"]), ends, [_SEASON, "end_idx"])
    best = _earliest_longest(located, entity, "drought")
    return best.select(entity, _SEASON, "drought", "first_year", "last_year")
