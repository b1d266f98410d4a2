"""Forecasts of countries' medal shares from earlier years.

A season's history is short, at most one value per year, so every country's
shares fit in an array and the model is worked out row by row in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The models tried: the mean or the median of so many last years.  The first one
# repeats the last year.
MODELS = [("mean", 1), ("mean", 2), ("mean", 3), ("mean", 5), ("mean", 8), ("mean", 13), ("mean", 1000)]
MODELS += [("median", 3), ("median", 5), ("median", 9), ("median", 15), ("median", 1000)]


def _predict(shares: Column, years: Column, model: tuple[str, int]) -> Column:
    """What a model makes of the first ``years`` entries of ``shares``."""
    kind, last = model
    window = F.slice(shares, F.greatest(years - last, F.lit(0)) + 1, F.least(years, F.lit(last)))
    if kind == "mean":
        return F.aggregate(window, F.lit(0.0), lambda total, x: total + x) / F.size(window)
    return F.get(F.sort_array(window), F.floor((F.size(window) - 1) / 2).cast("int"))


def medal_share_forecast(medal_table: DataFrame) -> DataFrame:
    """Per season and country: its forecast and actual share of the medals in the season's latest year.

    Of several simple models the one is used, season by season, that would have
    forecast the earlier years best, each from the years before it.  The latest
    year itself is only reported.  Countries without a medal before it have no row.
    """
    yearly = medal_table.filter(F.col("year") != 0).groupBy("season", "country", "year").agg(F.sum("total").alias("total"))
    every = F.sum("total").over(Window.partitionBy("season", "year"))
    shares = yearly.withColumn("all_total", every).filter(F.col("all_total") > 0)
    entry = F.struct("year", (F.col("total") / F.col("all_total")).alias("share"))
    countries = shares.groupBy("season", "country").agg(F.map_from_entries(F.collect_list(entry)).alias("by_year"))
    season = Window.partitionBy("season")
    years = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.map_keys("by_year")).over(season))))
    split = countries.withColumn("years", years).select(
        "season", "country", "by_year",
        F.element_at("years", -1).alias("year"),
        F.slice("years", 1, F.size("years") - 1).alias("history"),
    )

    def share(year: Column) -> Column:
        return F.coalesce(F.try_element_at("by_year", year), F.lit(0.0))

    known = split.filter(F.exists("history", lambda y: F.map_contains_key("by_year", y))).select(
        "season", "country", "year", share(F.col("year")).alias("actual_share"), F.transform("history", share).alias("past")
    )

    def past_error(model: tuple[str, int]) -> Column:
        tested = F.when(F.size("past") > 1, F.sequence(F.lit(1), F.size("past") - 1)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(tested, F.lit(0.0), lambda total, t: total + F.abs(_predict(F.col("past"), t, model) - F.get("past", t)))

    tried = known.withColumn("errors", F.array(*[past_error(m) for m in MODELS]))
    season_errors = F.array(*[F.sum(F.get("errors", i)).over(season) for i in range(len(MODELS))])
    forecasts = F.array(*[_predict(F.col("past"), F.size("past"), m) for m in MODELS])
    judged = tried.select("*", season_errors.alias("season_errors"))
    best = F.array_position("season_errors", F.array_min("season_errors")).cast("int")
    return judged.select("season", "country", "year", F.get(forecasts, best - 1).alias("predicted_share"), "actual_share")
