"""Standings, winners and shares computed from the medal table.

Everything starts from ``medal_table`` (or, for event-level questions, from
``medal_details``).  A standing is one row per year, season and country with
gold, total and weighted sums and a rank for each; the focus-country reports
rank and total over all countries first and filter last, so the filter never
changes a rank or a share.  Group totals are window sums or conditional sums
in a single aggregation, never a self-join of the table with its aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium import DEFAULT_FOCUS_COUNTRY
from podium.functions.columns import country_group, safe_ratio
from podium.operators.ranking import focus_share, group_winner, rank_in_group, share_of_group
from podium.plans.curate import MEDAL_DETAILS_SQL, MEDAL_TABLE_SQL

EDITION_KEYS = ["year", "season"]
DISCIPLINE_KEYS = ["season", "discipline_id", "discipline"]
STANDING_RANKS = {"gold_rank": "gold", "total_rank": "total", "weighted_rank": "weighted"}
STANDING_COLUMNS = [
    "year",
    "season",
    "country",
    "gold",
    "total",
    "weighted",
    "gold_rank",
    "total_rank",
    "weighted_rank",
]


def _sums(*measures: str):
    return [F.sum(m).alias(m) for m in measures]


def edition_standings(medal_table: DataFrame, entity: str = "country") -> DataFrame:
    """Gold, total and weighted per year, season and ``entity``, each with its own rank."""
    rolled = medal_table.groupBy(*EDITION_KEYS, entity).agg(*_sums("gold", "total", "weighted"))
    ranked = rank_in_group(rolled, EDITION_KEYS, STANDING_RANKS)
    return ranked.select(*[entity if c == "country" else c for c in STANDING_COLUMNS])


def with_winner(standings: DataFrame) -> DataFrame:
    """Standings plus each year and season's winner: the smallest rank-1 code by weighted score."""
    return group_winner(standings, EDITION_KEYS, "weighted_rank", "country")


def all_country_standings(medal_table: DataFrame) -> DataFrame:
    return with_winner(edition_standings(medal_table))


def country_standings(medal_table: DataFrame, country: str = DEFAULT_FOCUS_COUNTRY) -> DataFrame:
    """The focus country's standing at each year and season, with that edition's winner."""
    rows = all_country_standings(medal_table).filter(F.col("country") == F.lit(country))
    return rows.orderBy("year", "season")


def country_edition_share(
    medal_table: DataFrame, country: str = DEFAULT_FOCUS_COUNTRY
) -> DataFrame:
    """The focus country's share of all gold, total and weighted per year and season."""
    shares = share_of_group(
        edition_standings(medal_table),
        EDITION_KEYS,
        {"gold_share": "gold", "total_share": "total", "weighted_share": "weighted"},
    )
    rows = shares.filter(F.col("country") == F.lit(country)).select(
        "year",
        "season",
        "country",
        "gold_share",
        "gold_rank",
        "total_share",
        "total_rank",
        "weighted_share",
        "weighted_rank",
    )
    return rows.orderBy(F.desc("weighted_share"), "year", "season")


def country_discipline_totals(
    medal_table: DataFrame, country: str = DEFAULT_FOCUS_COUNTRY
) -> DataFrame:
    """The focus country's gold, total and weighted sums per season and discipline."""
    rows = (
        medal_table.filter(F.col("country") == F.lit(country))
        .groupBy(*DISCIPLINE_KEYS)
        .agg(*_sums("gold", "total", "weighted"))
    )
    return rows.orderBy(F.desc("total"), *DISCIPLINE_KEYS)


def country_discipline_share(
    medal_table: DataFrame, country: str = DEFAULT_FOCUS_COUNTRY
) -> DataFrame:
    """The focus country's share of each season and discipline's medals, zeros included."""
    is_focus = F.col("country") == F.lit(country)
    rows = medal_table.groupBy(*DISCIPLINE_KEYS).agg(
        focus_share(is_focus, "gold").alias("gold_share"),
        focus_share(is_focus, "total").alias("total_share"),
        focus_share(is_focus, "weighted").alias("weighted_share"),
    )
    return rows.orderBy(F.desc("total_share"), *DISCIPLINE_KEYS)


def weakest_disciplines(
    medal_table: DataFrame, country: str = DEFAULT_FOCUS_COUNTRY, top: int = 10
) -> DataFrame:
    """The ``top`` disciplines with the focus country's smallest total share; ties all kept.

    The ranked set has one row per season and discipline, a size fixed by the
    discipline list, so a single ordered window over it is cheap.
    """
    shares = country_discipline_share(medal_table, country).filter(
        F.col("total_share").isNotNull()
    )
    ranked = shares.withColumn("rank", F.rank().over(Window.orderBy(F.asc("total_share"))))
    return ranked.filter(F.col("rank") <= top).select(*DISCIPLINE_KEYS, "total_share", "rank")


def edition_winners(medal_table: DataFrame) -> DataFrame:
    """Per year and season: winner, its score and share, number of tied leaders and of countries."""
    is_leader = F.col("weighted_rank") == 1
    rows = (
        edition_standings(medal_table)
        .groupBy(*EDITION_KEYS)
        .agg(
            F.min(F.when(is_leader, F.col("country"))).alias("winner"),
            F.max(F.when(is_leader, F.col("weighted"))).alias("weighted"),
            F.sum("weighted").alias("_all"),
            F.count_if(is_leader).alias("leaders"),
            F.count(F.lit(1)).alias("countries"),
        )
    )
    return rows.select(
        *EDITION_KEYS,
        "winner",
        "weighted",
        safe_ratio("weighted", "_all").alias("weighted_share"),
        "leaders",
        "countries",
    )


def lineage_group_standings(medal_table: DataFrame) -> DataFrame:
    """Standings after merging historic codes into their successor groups."""
    grouped = medal_table.withColumn("country_group", country_group("country"))
    return edition_standings(grouped, entity="country_group")


def country_medal_totals_all_time(medal_table: DataFrame) -> DataFrame:
    """All-time medal table per country, ranked by weighted score.

    The rank runs over one row per country code, a set bounded by the code
    list rather than by the awards.
    """
    totals = medal_table.groupBy("country").agg(
        *_sums("gold", "silver", "bronze", "total", "weighted")
    )
    return totals.withColumn("rank", F.rank().over(Window.orderBy(F.desc("weighted"))))


def gender_performance(medal_table: DataFrame) -> DataFrame:
    """Gold, total and weighted sums per country and event gender."""
    return medal_table.groupBy("country", "gender").agg(*_sums("gold", "total", "weighted"))


def gender_discipline_strength(
    medal_table: DataFrame, country: str = DEFAULT_FOCUS_COUNTRY
) -> DataFrame:
    """The focus country's share of men's and women's medals per season and discipline."""
    is_focus = F.col("country") == F.lit(country)
    rows = (
        medal_table.filter(F.col("gender").isin("Men", "Women"))
        .groupBy(*DISCIPLINE_KEYS, "gender")
        .agg(
            F.sum(F.when(is_focus, F.col("total")).otherwise(F.lit(0))).alias("focus_total"),
            F.sum("total").alias("all_total"),
        )
    )
    return rows.withColumn("total_share", safe_ratio("focus_total", "all_total"))


def country_event_share(medals: DataFrame, country: str = DEFAULT_FOCUS_COUNTRY) -> DataFrame:
    """The focus country's share of the award rows of every event."""
    rows = medals.groupBy("discipline_id", "event").agg(
        F.count_if(F.col("country") == F.lit(country)).alias("focus_medals"),
        F.count(F.lit(1)).alias("all_medals"),
    )
    return rows.withColumn("share", safe_ratio("focus_medals", "all_medals"))


def dominance_shift(
    medal_table: DataFrame, country: str = DEFAULT_FOCUS_COUNTRY, split_year: int = 1960
) -> DataFrame:
    """The focus country's share of each discipline's medals before and after ``split_year``."""
    is_focus = F.col("country") == F.lit(country)
    before = F.col("year") < F.lit(split_year)
    after = ~before

    def part(cond):
        return F.sum(F.when(cond, F.col("total")).otherwise(F.lit(0)))

    rows = (
        medal_table.filter(F.col("year") != 0)
        .groupBy(*DISCIPLINE_KEYS)
        .agg(
            safe_ratio(part(is_focus & before), part(before)).alias("share_before"),
            safe_ratio(part(is_focus & after), part(after)).alias("share_after"),
        )
    )
    return rows.withColumn("change", F.col("share_after") - F.col("share_before"))


# DuckDB statements stating the same results over the stored tables, in the
# shape of a join of each table with its aggregate.

EDITION_STANDINGS_SQL = f"""
WITH medal_table AS ({MEDAL_TABLE_SQL}),
s AS (
  SELECT year, season, country, sum(gold)::BIGINT AS gold, sum(total)::BIGINT AS total,
         sum(weighted)::BIGINT AS weighted
  FROM medal_table GROUP BY year, season, country
)
SELECT year, season, country, gold, total, weighted,
       (SELECT count(*) FROM s o WHERE o.year = s.year AND o.season IS NOT DISTINCT FROM s.season
          AND o.gold > s.gold)::INTEGER + 1 AS gold_rank,
       (SELECT count(*) FROM s o WHERE o.year = s.year AND o.season IS NOT DISTINCT FROM s.season
          AND o.total > s.total)::INTEGER + 1 AS total_rank,
       (SELECT count(*) FROM s o WHERE o.year = s.year AND o.season IS NOT DISTINCT FROM s.season
          AND o.weighted > s.weighted)::INTEGER + 1 AS weighted_rank
FROM s
"""

ALL_COUNTRY_STANDINGS_SQL = f"""
WITH st AS ({EDITION_STANDINGS_SQL}),
first AS (
  SELECT year, season, min(country) AS winner FROM st WHERE weighted_rank = 1
  GROUP BY year, season
)
SELECT st.*, first.winner
FROM st LEFT JOIN first
  ON st.year = first.year AND st.season IS NOT DISTINCT FROM first.season
"""

COUNTRY_STANDINGS_SQL = f"""
SELECT * FROM ({ALL_COUNTRY_STANDINGS_SQL}) WHERE country = 'USA'
"""

COUNTRY_EDITION_SHARE_SQL = f"""
WITH st AS ({EDITION_STANDINGS_SQL}),
t AS (
  SELECT year, season, sum(gold) AS tg, sum(total) AS tt, sum(weighted) AS tw
  FROM st GROUP BY year, season
)
SELECT st.year, st.season, st.country,
       st.gold / nullif(t.tg, 0) AS gold_share, st.gold_rank,
       st.total / nullif(t.tt, 0) AS total_share, st.total_rank,
       st.weighted / nullif(t.tw, 0) AS weighted_share, st.weighted_rank
FROM st JOIN t ON st.year = t.year AND st.season IS NOT DISTINCT FROM t.season
WHERE st.country = 'USA'
"""

COUNTRY_DISCIPLINE_TOTALS_SQL = f"""
WITH medal_table AS ({MEDAL_TABLE_SQL})
SELECT season, discipline_id, discipline, sum(gold)::BIGINT AS gold,
       sum(total)::BIGINT AS total, sum(weighted)::BIGINT AS weighted
FROM medal_table WHERE country = 'USA'
GROUP BY season, discipline_id, discipline
"""

COUNTRY_DISCIPLINE_SHARE_SQL = f"""
WITH medal_table AS ({MEDAL_TABLE_SQL}),
t AS (
  SELECT season, discipline_id, discipline, sum(gold) AS tg, sum(total) AS tt,
         sum(weighted) AS tw
  FROM medal_table GROUP BY season, discipline_id, discipline
),
x AS (
  SELECT season, discipline_id, sum(gold) AS g, sum(total) AS tot, sum(weighted) AS w
  FROM medal_table WHERE country = 'USA' GROUP BY season, discipline_id
)
SELECT t.season, t.discipline_id, t.discipline,
       coalesce(x.g, 0) / nullif(t.tg, 0) AS gold_share,
       coalesce(x.tot, 0) / nullif(t.tt, 0) AS total_share,
       coalesce(x.w, 0) / nullif(t.tw, 0) AS weighted_share
FROM t LEFT JOIN x
  ON t.season IS NOT DISTINCT FROM x.season AND t.discipline_id IS NOT DISTINCT FROM x.discipline_id
"""

WEAKEST_DISCIPLINES_SQL = f"""
WITH s AS (SELECT * FROM ({COUNTRY_DISCIPLINE_SHARE_SQL}) WHERE total_share IS NOT NULL),
r AS (
  SELECT season, discipline_id, discipline, total_share,
         ((SELECT count(*) FROM s o WHERE o.total_share < s.total_share) + 1)::INTEGER AS rank
  FROM s
)
SELECT * FROM r WHERE rank <= 10
"""

EDITION_WINNERS_SQL = f"""
WITH st AS ({EDITION_STANDINGS_SQL})
SELECT year, season,
       min(country) FILTER (WHERE weighted_rank = 1) AS winner,
       max(weighted) AS weighted,
       max(weighted) / nullif(sum(weighted), 0) AS weighted_share,
       count(*) FILTER (WHERE weighted_rank = 1) AS leaders,
       count(*) AS countries
FROM st GROUP BY year, season
"""

LINEAGE_GROUP_STANDINGS_SQL = f"""
WITH medal_table AS ({MEDAL_TABLE_SQL}),
s AS (
  SELECT year, season,
         CASE country WHEN 'URS' THEN 'RUS' WHEN 'EUN' THEN 'RUS' WHEN 'ROC' THEN 'RUS'
                      WHEN 'SAA' THEN 'GER' WHEN 'GDR' THEN 'GER' WHEN 'FRG' THEN 'GER'
                      WHEN 'BOH' THEN 'CZE' WHEN 'TCH' THEN 'CZE' WHEN 'ANZ' THEN 'AUS'
                      ELSE country END AS country_group,
         sum(gold)::BIGINT AS gold, sum(total)::BIGINT AS total, sum(weighted)::BIGINT AS weighted
  FROM medal_table GROUP BY ALL
)
SELECT year, season, country_group, gold, total, weighted,
       (rank() OVER (PARTITION BY year, season ORDER BY gold DESC))::INTEGER AS gold_rank,
       (rank() OVER (PARTITION BY year, season ORDER BY total DESC))::INTEGER AS total_rank,
       (rank() OVER (PARTITION BY year, season ORDER BY weighted DESC))::INTEGER AS weighted_rank
FROM s
"""

COUNTRY_MEDAL_TOTALS_ALL_TIME_SQL = f"""
WITH medal_table AS ({MEDAL_TABLE_SQL}),
s AS (
  SELECT country, sum(gold)::BIGINT AS gold, sum(silver)::BIGINT AS silver,
         sum(bronze)::BIGINT AS bronze, sum(total)::BIGINT AS total,
         sum(weighted)::BIGINT AS weighted
  FROM medal_table GROUP BY country
)
SELECT *, ((SELECT count(*) FROM s o WHERE o.weighted > s.weighted) + 1)::INTEGER AS rank FROM s
"""

GENDER_PERFORMANCE_SQL = f"""
WITH medal_table AS ({MEDAL_TABLE_SQL})
SELECT country, gender, sum(gold)::BIGINT AS gold, sum(total)::BIGINT AS total,
       sum(weighted)::BIGINT AS weighted
FROM medal_table GROUP BY country, gender
"""

GENDER_DISCIPLINE_STRENGTH_SQL = f"""
WITH medal_table AS ({MEDAL_TABLE_SQL})
SELECT season, discipline_id, discipline, gender,
       coalesce(sum(total) FILTER (WHERE country = 'USA'), 0)::BIGINT AS focus_total,
       sum(total)::BIGINT AS all_total,
       coalesce(sum(total) FILTER (WHERE country = 'USA'), 0) / nullif(sum(total), 0) AS total_share
FROM medal_table WHERE gender IN ('Men', 'Women')
GROUP BY season, discipline_id, discipline, gender
"""

COUNTRY_EVENT_SHARE_SQL = f"""
WITH medals AS ({MEDAL_DETAILS_SQL})
SELECT discipline_id, event,
       count(*) FILTER (WHERE country = 'USA') AS focus_medals,
       count(*) AS all_medals,
       (count(*) FILTER (WHERE country = 'USA')) / count(*) AS share
FROM medals GROUP BY discipline_id, event
"""

DOMINANCE_SHIFT_SQL = f"""
WITH medal_table AS ({MEDAL_TABLE_SQL}),
s AS (
  SELECT season, discipline_id, discipline,
    coalesce(sum(total) FILTER (WHERE country = 'USA' AND year < 1960), 0)
      / nullif(coalesce(sum(total) FILTER (WHERE year < 1960), 0), 0) AS share_before,
    coalesce(sum(total) FILTER (WHERE country = 'USA' AND year >= 1960), 0)
      / nullif(coalesce(sum(total) FILTER (WHERE year >= 1960), 0), 0) AS share_after
  FROM medal_table WHERE year <> 0
  GROUP BY season, discipline_id, discipline
)
SELECT *, share_after - share_before AS change FROM s
"""
