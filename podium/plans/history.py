"""How countries, participants and disciplines fared over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import medal_count, safe_ratio, strip_outer
from podium.operators.runs import longest_droughts, longest_streaks
from podium.plans.curate import MEDAL_DETAILS_SQL, MEDAL_TABLE_SQL


def _dated(medal_table: DataFrame) -> DataFrame:
    """Medal-table rows of known editions (year 0 stands for an unknown one)."""
    return medal_table.filter(F.col("year") != 0)


def cumulative_country_medals(medal_table: DataFrame) -> DataFrame:
    """Running medal total of every country per season over the years."""
    per_year = (
        _dated(medal_table).groupBy("country", "season", "year").agg(F.sum("total").alias("total"))
    )
    w = (
        Window.partitionBy("country", "season")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_year.withColumn("running_total", F.sum("total").over(w))


def country_first_medal(medal_table: DataFrame) -> DataFrame:
    """First year with a medal and with a gold, and the number of medal years, per country and season."""
    return (
        _dated(medal_table)
        .groupBy("country", "season")
        .agg(
            F.min("year").alias("first_year"),
            F.min(F.when(F.col("gold") > 0, F.col("year"))).alias("first_gold_year"),
            F.count_distinct("year").alias("years"),
        )
    )


def discipline_medal_history(medals: DataFrame) -> DataFrame:
    """Award rows and medal-winning countries per discipline, year and season."""
    return (
        medals.filter(F.col("year").isNotNull())
        .groupBy("discipline_id", "discipline", "year", "season")
        .agg(F.count(F.lit(1)).alias("medals"), F.count_distinct("country").alias("countries"))
    )


def participant_medal_counts(medals: DataFrame) -> DataFrame:
    """Medals per participant (outer white space trimmed) and country, with first and last year."""
    named = medals.withColumn("participant", strip_outer("participant")).filter(
        F.col("participant") != F.lit("")
    )
    counted = named.groupBy("participant", "country").agg(
        medal_count("medal", "Gold").alias("gold"),
        medal_count("medal", "Silver").alias("silver"),
        medal_count("medal", "Bronze").alias("bronze"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return counted.select(
        "participant",
        "country",
        "gold",
        "silver",
        "bronze",
        (F.col("gold") + F.col("silver") + F.col("bronze")).alias("total"),
        "first_year",
        "last_year",
    )


def longest_medal_streaks(medal_table: DataFrame) -> DataFrame:
    """Longest run of consecutive editions with a medal, per country and season."""
    return longest_streaks(_dated(medal_table).select("country", "season", "year"))


def longest_medal_droughts(medal_table: DataFrame) -> DataFrame:
    """Longest run of consecutive editions without a medal after the first one."""
    return longest_droughts(_dated(medal_table).select("country", "season", "year"))


def discipline_dominance_by_decade(medal_table: DataFrame) -> DataFrame:
    """Per season, discipline and decade: the country with most medals and its share.

    Columns: season, discipline_id, discipline, decade (first year of the
    decade), leader (largest total, smallest code among ties), leader_total,
    all_total, share (NULL when all_total is 0) and countries (countries
    with a medal row).  The ordering window runs over one row per country of
    a group, a set bounded by the country list.
    """
    keys = ["season", "discipline_id", "discipline", "decade"]
    per_country = (
        _dated(medal_table)
        .withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
        .groupBy(*keys, "country")
        .agg(F.sum("total").alias("total"))
    )
    w = Window.partitionBy(*keys).orderBy(F.desc("total"), F.asc("country"))
    groups = Window.partitionBy(*keys)
    ranked = (
        per_country.withColumn("_pos", F.row_number().over(w))
        .withColumn("all_total", F.sum("total").over(groups))
        .withColumn("countries", F.count(F.lit(1)).over(groups))
    )
    return ranked.filter(F.col("_pos") == 1).select(
        *keys,
        F.col("country").alias("leader"),
        F.col("total").alias("leader_total"),
        "all_total",
        safe_ratio("total", "all_total").alias("share"),
        "countries",
    )


def event_program_history(events: DataFrame, editions: DataFrame) -> DataFrame:
    """First and last year of every event, and whether it was dropped while its discipline went on.

    An event counts as dropped when its season held the discipline in a later
    year; if the whole discipline ended with it, it does not.  Events are
    reduced to one row per edition before the editions are joined.
    """
    listed = events.filter(F.col("edition_id").isNotNull()).select("edition_id", "discipline_id", "event").distinct()
    dated = editions.filter(F.col("year").isNotNull()).select("edition_id", "season", "year").distinct()
    held = listed.join(dated, "edition_id").select("season", "discipline_id", "event", "year").distinct()
    spans = held.groupBy("season", "discipline_id", "event").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("years")
    )
    latest = spans.groupBy(F.col("season").alias("of_season"), F.col("discipline_id").alias("of_discipline")).agg(
        F.max("last_year").alias("discipline_year")
    )
    same = F.col("season").eqNullSafe(F.col("of_season")) & F.col("discipline_id").eqNullSafe(F.col("of_discipline"))
    return spans.join(latest, same).select(
        "season", "discipline_id", "event", "first_year", "last_year", "years",
        (F.col("discipline_year") > F.col("last_year")).alias("dropped"),
    )


CUMULATIVE_COUNTRY_MEDALS_SQL = f"""
WITH medal_table AS ({MEDAL_TABLE_SQL}),
s AS (
  SELECT country, season, year, sum(total)::BIGINT AS total
  FROM medal_table WHERE year <> 0 GROUP BY country, season, year
)
SELECT a.country, a.season, a.year, a.total,
       (SELECT sum(b.total) FROM s b WHERE b.country = a.country
          AND b.season IS NOT DISTINCT FROM a.season AND b.year <= a.year)::BIGINT AS running_total
FROM s a
"""

COUNTRY_FIRST_MEDAL_SQL = f"""
WITH medal_table AS ({MEDAL_TABLE_SQL})
SELECT country, season, min(year) AS first_year,
       min(year) FILTER (WHERE gold > 0) AS first_gold_year,
       count(DISTINCT year) AS years
FROM medal_table WHERE year <> 0 GROUP BY country, season
"""

DISCIPLINE_MEDAL_HISTORY_SQL = f"""
WITH medals AS ({MEDAL_DETAILS_SQL})
SELECT discipline_id, discipline, year, season, count(*) AS medals,
       count(DISTINCT country) AS countries
FROM medals WHERE year IS NOT NULL GROUP BY discipline_id, discipline, year, season
"""

PARTICIPANT_MEDAL_COUNTS_SQL = f"""
WITH medals AS ({MEDAL_DETAILS_SQL}),
n AS (SELECT *, trim(participant, ' \t\r\n') AS p FROM medals)
SELECT p AS participant, country,
       count(*) FILTER (WHERE medal = 'Gold') AS gold,
       count(*) FILTER (WHERE medal = 'Silver') AS silver,
       count(*) FILTER (WHERE medal = 'Bronze') AS bronze,
       (count(*) FILTER (WHERE medal = 'Gold') + count(*) FILTER (WHERE medal = 'Silver')
        + count(*) FILTER (WHERE medal = 'Bronze')) AS total,
       min(year) AS first_year, max(year) AS last_year
FROM n WHERE p <> '' GROUP BY p, country
"""

_EDITION_PRESENCE_SQL = f"""
WITH medal_table AS ({MEDAL_TABLE_SQL}),
pres AS (SELECT DISTINCT country, season, year FROM medal_table WHERE year <> 0),
cal AS (
  SELECT season, year, row_number() OVER (PARTITION BY season ORDER BY year) AS idx,
         count(*) OVER (PARTITION BY season) AS last_idx
  FROM (SELECT DISTINCT season, year FROM pres)
),
p AS (
  SELECT pres.country, pres.season, pres.year, cal.idx, cal.last_idx
  FROM pres JOIN cal ON pres.season IS NOT DISTINCT FROM cal.season AND pres.year = cal.year
)
"""

LONGEST_MEDAL_STREAKS_SQL = (
    _EDITION_PRESENCE_SQL
    + """,
runs AS (
  SELECT country, season, count(*)::INTEGER AS streak, min(year) AS first_year, max(year) AS last_year
  FROM (SELECT *, idx - row_number() OVER (PARTITION BY country, season ORDER BY idx) AS g FROM p)
  GROUP BY country, season, g
)
SELECT country, season, streak, first_year, last_year FROM (
  SELECT *, row_number() OVER (PARTITION BY country, season ORDER BY streak DESC, first_year) AS k
  FROM runs
) WHERE k = 1
"""
)

LONGEST_MEDAL_DROUGHTS_SQL = (
    _EDITION_PRESENCE_SQL
    + """,
gaps AS (
  SELECT country, season, idx + 1 AS s_idx,
         coalesce(lead(idx) OVER (PARTITION BY country, season ORDER BY idx), last_idx + 1) - 1 AS e_idx
  FROM p
),
runs AS (
  SELECT g.country, g.season, (g.e_idx - g.s_idx + 1)::INTEGER AS drought,
         c1.year AS first_year, c2.year AS last_year
  FROM gaps g
  JOIN cal c1 ON c1.season IS NOT DISTINCT FROM g.season AND c1.idx = g.s_idx
  JOIN cal c2 ON c2.season IS NOT DISTINCT FROM g.season AND c2.idx = g.e_idx
  WHERE g.e_idx >= g.s_idx
)
SELECT country, season, drought, first_year, last_year FROM (
  SELECT *, row_number() OVER (PARTITION BY country, season ORDER BY drought DESC, first_year) AS k
  FROM runs
) WHERE k = 1
"""
)

DISCIPLINE_DOMINANCE_BY_DECADE_SQL = f"""
WITH medal_table AS ({MEDAL_TABLE_SQL}),
c AS (
  SELECT season, discipline_id, discipline, (floor(year / 10) * 10)::INTEGER AS decade, country,
         sum(total)::BIGINT AS total
  FROM medal_table WHERE year <> 0 GROUP BY ALL
),
g AS (
  SELECT season, discipline_id, discipline, decade, sum(total)::BIGINT AS all_total,
         count(*) AS countries, max(total) AS top
  FROM c GROUP BY ALL
)
SELECT g.season, g.discipline_id, g.discipline, g.decade,
       min(c.country) AS leader, g.top AS leader_total, g.all_total,
       g.top / nullif(g.all_total, 0) AS share, g.countries
FROM g JOIN c ON c.season IS NOT DISTINCT FROM g.season
  AND c.discipline_id IS NOT DISTINCT FROM g.discipline_id
  AND c.discipline IS NOT DISTINCT FROM g.discipline
  AND c.decade = g.decade AND c.total = g.top
GROUP BY g.season, g.discipline_id, g.discipline, g.decade, g.top, g.all_total, g.countries
"""

EVENT_PROGRAM_HISTORY_SQL = """
WITH pairs AS (
  SELECT e.season, v.discipline_id, v.event, e.year
  FROM edition_events v JOIN editions e ON v.edition_id = e.edition_id WHERE e.year IS NOT NULL
),
s AS (
  SELECT season, discipline_id, event, min(year) AS first_year, max(year) AS last_year,
         count(DISTINCT year) AS years
  FROM pairs GROUP BY ALL
)
SELECT s.*, EXISTS (
  SELECT 1 FROM pairs p WHERE p.season IS NOT DISTINCT FROM s.season
    AND p.discipline_id IS NOT DISTINCT FROM s.discipline_id AND p.year > s.last_year) AS dropped
FROM s
"""
