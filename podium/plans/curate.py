"""Curated tables: award rows with edition and discipline attributes, and the
scored medal table.

``medal_details`` keeps every award that has a country, with the edition's
year and season (never the discipline's usual season) and the discipline's
name.  ``medal_table`` counts those rows per year, season, discipline, gender
and country.  Counts are rows, not distinct medals: every member of a team
counts, as the site lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import DEFAULT_WEIGHTS, event_gender, medal_count, weighted_score

MEDAL_TABLE_KEYS = ["year", "season", "discipline_id", "discipline", "gender", "country"]


def medal_details(awards: DataFrame, editions: DataFrame, disciplines: DataFrame) -> DataFrame:
    """Awards with a country, joined to their edition(s) and discipline.

    Both joins are left joins on equality, so an award whose edition or
    discipline is unknown keeps NULL attributes and an edition listed twice
    repeats its awards.  The dimensions are small next to the awards; Spark
    broadcasts them when their measured size is under the broadcast threshold
    and falls back to a shuffle join otherwise.
    """
    a = awards.filter(F.col("country").isNotNull()).select(
        "edition_id", "discipline_id", "event", "medal", "country", "participant"
    )
    e = editions.select("edition_id", "year", "season").filter(F.col("edition_id").isNotNull())
    d = disciplines.select("discipline_id", "discipline").filter(F.col("discipline_id").isNotNull())
    joined = a.join(e, "edition_id", "left").join(d, "discipline_id", "left")
    return joined.select(
        "year",
        "season",
        "discipline_id",
        "discipline",
        "event",
        event_gender("event").alias("gender"),
        "medal",
        "country",
        "participant",
    )


def medal_table(
    medals: DataFrame, weights: tuple[int, int, int] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Medal counts, total and weighted score per year, season, discipline, gender, country.

    A NULL year (an award of an unknown edition) becomes 0.  The discipline
    name is carried as a grouping key: it is a function of the discipline id,
    so no second join to the disciplines is needed.  One aggregation with
    map-side partial counts; the three medal columns are conditional counts
    rather than a pivot, which would add a second shuffle.
    """
    grouped = medals.withColumn("year", F.coalesce(F.col("year"), F.lit(0))).groupBy(
        *MEDAL_TABLE_KEYS
    )
    counted = grouped.agg(
        medal_count("medal", "Gold").alias("gold"),
        medal_count("medal", "Silver").alias("silver"),
        medal_count("medal", "Bronze").alias("bronze"),
    )
    return counted.select(
        *MEDAL_TABLE_KEYS,
        "gold",
        "silver",
        "bronze",
        (F.col("gold") + F.col("silver") + F.col("bronze")).alias("total"),
        weighted_score("gold", "silver", "bronze", weights).alias("weighted"),
    )


def medal_counts(
    awards: DataFrame,
    editions: DataFrame,
    disciplines: DataFrame,
    weights: tuple[int, int, int] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Medal-table rows counted per edition before the edition and discipline joins.

    Awards with a country are first counted per edition, discipline, gender,
    country and medal (partial counts on the map side), and only those counts
    are joined to the editions and disciplines.  A join that cannot be
    broadcast therefore shuffles counts, not award rows, and an edition
    holding a large share of the awards brings at most one row per
    discipline, gender, country and medal.  Same columns as
    :func:`medal_table`; summing them per any coarser key, or asking whether
    a group has a row, gives the medal table's answer (an edition listed
    twice counts twice, as the row-level join does).
    """
    counted = (
        awards.filter(F.col("country").isNotNull())
        .select("edition_id", "discipline_id", event_gender("event").alias("gender"), "country", "medal")
        .groupBy("edition_id", "discipline_id", "gender", "country")
        .agg(
            medal_count("medal", "Gold").alias("gold"),
            medal_count("medal", "Silver").alias("silver"),
            medal_count("medal", "Bronze").alias("bronze"),
        )
    )
    e = editions.select("edition_id", "year", "season").filter(F.col("edition_id").isNotNull())
    d = disciplines.select("discipline_id", "discipline").filter(F.col("discipline_id").isNotNull())
    joined = counted.join(e, "edition_id", "left").join(d, "discipline_id", "left")
    return joined.select(
        F.coalesce(F.col("year"), F.lit(0)).alias("year"),
        "season",
        "discipline_id",
        "discipline",
        "gender",
        "country",
        "gold",
        "silver",
        "bronze",
        (F.col("gold") + F.col("silver") + F.col("bronze")).alias("total"),
        weighted_score("gold", "silver", "bronze", weights).alias("weighted"),
    )


def sort_medal_table(table: DataFrame) -> DataFrame:
    """Display order: year, season, discipline, gender, then total and score descending."""
    return table.orderBy(
        F.asc("year"),
        F.asc("season"),
        F.asc("discipline_id"),
        F.asc("gender"),
        F.desc("total"),
        F.desc("weighted"),
        F.asc("country"),
    )


MEDAL_DETAILS_SQL = """
SELECT e.year, e.season, m.discipline_id, d.discipline, m.event,
       trim(regexp_replace(m.event, '(?s)^.*,', ''), ' \t\r\n') AS gender,
       m.medal, m.country, m.participant
FROM edition_event_medals m
LEFT JOIN editions e ON m.edition_id = e.edition_id
LEFT JOIN disciplines d ON m.discipline_id = d.discipline_id
WHERE m.country IS NOT NULL
"""

MEDAL_TABLE_SQL = f"""
WITH medals AS ({MEDAL_DETAILS_SQL}),
counted AS (
  SELECT coalesce(year, 0) AS year, season, discipline_id, gender, country, medal,
         count(*) AS n
  FROM medals
  GROUP BY ALL
),
pivoted AS (
  SELECT year, season, discipline_id, gender, country,
         coalesce(sum(n) FILTER (WHERE medal = 'Gold'), 0) AS gold,
         coalesce(sum(n) FILTER (WHERE medal = 'Silver'), 0) AS silver,
         coalesce(sum(n) FILTER (WHERE medal = 'Bronze'), 0) AS bronze
  FROM counted
  GROUP BY ALL
)
SELECT p.year::INTEGER AS year, p.season, p.discipline_id, d.discipline, p.gender, p.country,
       p.gold::BIGINT AS gold, p.silver::BIGINT AS silver, p.bronze::BIGINT AS bronze,
       (p.gold + p.silver + p.bronze)::BIGINT AS total,
       (7 * p.gold + 4 * p.silver + 2 * p.bronze)::BIGINT AS weighted
FROM pivoted p
LEFT JOIN disciplines d ON p.discipline_id = d.discipline_id
"""
