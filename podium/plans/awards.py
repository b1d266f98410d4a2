"""Reports read straight from the raw award rows (no edition attributes needed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium import DEFAULT_FOCUS_COUNTRY
from podium.functions.columns import MEDALS, medal_count, safe_ratio, weighted_score

_MEDAL_COLUMNS = {"Gold": "gold", "Silver": "silver", "Bronze": "bronze"}


def _counts_and_total(df: DataFrame, keys: list[str]) -> DataFrame:
    counted = df.groupBy(*keys).agg(
        *[medal_count("medal", m).alias(c) for m, c in _MEDAL_COLUMNS.items()]
    )
    return counted.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))


def edition_id_standings(awards: DataFrame) -> DataFrame:
    """Rows-counted medal table and weighted rank within each single edition id."""
    counted = _counts_and_total(awards.filter(F.col("country").isNotNull()), ["edition_id", "country"])
    scored = counted.withColumn("weighted", weighted_score("gold", "silver", "bronze"))
    w = Window.partitionBy("edition_id").orderBy(F.desc("weighted"))
    return scored.withColumn("weighted_rank", F.rank().over(w)).select(
        "edition_id", "country", "gold", "silver", "bronze", "total", "weighted", "weighted_rank"
    )


def edition_country_medals(awards: DataFrame) -> DataFrame:
    """Medal table per edition and country where a team medal counts once.

    A medal is a distinct result id per edition, country and medal.  The
    distinct step shuffles on all four columns, so a country holding a large
    share of the rows is spread over many tasks before the final count.
    """
    medals = (
        awards.filter(
            F.col("country").isNotNull()
            & F.col("result_id").isNotNull()
            & F.col("medal").isin(*MEDALS)
        )
        .select("edition_id", "country", "medal", "result_id")
        .distinct()
    )
    return _counts_and_total(medals, ["edition_id", "country"])


def event_podiums(awards: DataFrame) -> DataFrame:
    """Per edition and result id: the event name and the sorted country codes of each medal."""

    def codes(medal: str):
        return F.array_sort(F.collect_set(F.when(F.col("medal") == F.lit(medal), F.col("country"))))

    return (
        awards.filter(F.col("result_id").isNotNull())
        .groupBy("edition_id", "result_id")
        .agg(
            F.min("event").alias("event"),
            codes("Gold").alias("gold"),
            codes("Silver").alias("silver"),
            codes("Bronze").alias("bronze"),
        )
    )


def host_country_results(editions: DataFrame, awards: DataFrame) -> DataFrame:
    """How each host did at the editions it hosted; one row per editions row with a host.

    Awards are aggregated per edition and country first (partial counts on
    the map side), and only then joined to the much smaller editions list.
    """
    counted = _counts_and_total(
        awards.filter(F.col("country").isNotNull() & F.col("edition_id").isNotNull()),
        ["edition_id", "country"],
    ).withColumnRenamed("country", "host_country")
    hosts = editions.filter(F.col("host_country").isNotNull()).select(
        "edition_id", "year", "season", "host_country"
    )
    joined = hosts.join(counted, ["edition_id", "host_country"], "left")
    return joined.select(
        "edition_id",
        "year",
        "season",
        "host_country",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("gold", "silver", "bronze", "total")],
    )


def head_to_head(awards: DataFrame, country: str = DEFAULT_FOCUS_COUNTRY) -> DataFrame:
    """Per rival of ``country``: the events where both won a medal, and who did better in how many.

    A country's result in an event is its best medal there, so team members and
    repeated rows add nothing.  Each event is reduced to one row per country
    before the focus country's row is set beside the others, which pairs
    nobody else.
    """
    rank = F.array_position(F.array(*[F.lit(m) for m in MEDALS]), F.col("medal"))
    best = (
        awards.filter(F.col("country").isNotNull() & F.col("result_id").isNotNull() & F.col("medal").isin(*MEDALS))
        .groupBy("edition_id", "result_id", "country")
        .agg(F.min(rank).alias("place"))
    )
    event = Window.partitionBy("edition_id", "result_id")
    focus = F.min(F.when(F.col("country") == country, F.col("place"))).over(event)
    met = best.withColumn("focus_place", focus).filter(F.col("focus_place").isNotNull() & (F.col("country") != country))
    return met.groupBy(F.col("country").alias("rival")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("focus_place") < F.col("place")).alias("ahead"),
        F.count_if(F.col("focus_place") > F.col("place")).alias("behind"),
        F.count_if(F.col("focus_place") == F.col("place")).alias("level"),
    )


EDITION_ID_STANDINGS_SQL = """
WITH s AS (
  SELECT edition_id, country,
         count(*) FILTER (WHERE medal = 'Gold') AS gold,
         count(*) FILTER (WHERE medal = 'Silver') AS silver,
         count(*) FILTER (WHERE medal = 'Bronze') AS bronze
  FROM edition_event_medals WHERE country IS NOT NULL GROUP BY edition_id, country
),
t AS (SELECT *, gold + silver + bronze AS total, 7 * gold + 4 * silver + 2 * bronze AS weighted FROM s)
SELECT *, (rank() OVER (PARTITION BY edition_id ORDER BY weighted DESC))::INTEGER AS weighted_rank FROM t
"""

EDITION_COUNTRY_MEDALS_SQL = """
SELECT edition_id, country,
       count(DISTINCT result_id) FILTER (WHERE medal = 'Gold') AS gold,
       count(DISTINCT result_id) FILTER (WHERE medal = 'Silver') AS silver,
       count(DISTINCT result_id) FILTER (WHERE medal = 'Bronze') AS bronze,
       count(DISTINCT result_id) FILTER (WHERE medal = 'Gold')
         + count(DISTINCT result_id) FILTER (WHERE medal = 'Silver')
         + count(DISTINCT result_id) FILTER (WHERE medal = 'Bronze') AS total
FROM edition_event_medals
WHERE country IS NOT NULL AND result_id IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze')
GROUP BY edition_id, country
"""

EVENT_PODIUMS_SQL = """
SELECT edition_id, result_id, min(event) AS event,
       coalesce(list_sort(list_distinct(list(country) FILTER (WHERE medal = 'Gold' AND country IS NOT NULL))), []) AS gold,
       coalesce(list_sort(list_distinct(list(country) FILTER (WHERE medal = 'Silver' AND country IS NOT NULL))), []) AS silver,
       coalesce(list_sort(list_distinct(list(country) FILTER (WHERE medal = 'Bronze' AND country IS NOT NULL))), []) AS bronze
FROM edition_event_medals WHERE result_id IS NOT NULL GROUP BY edition_id, result_id
"""

HOST_COUNTRY_RESULTS_SQL = """
SELECT e.edition_id, e.year, e.season, e.host_country,
       (SELECT count(*) FROM edition_event_medals m WHERE m.edition_id = e.edition_id
          AND m.country = e.host_country AND m.medal = 'Gold') AS gold,
       (SELECT count(*) FROM edition_event_medals m WHERE m.edition_id = e.edition_id
          AND m.country = e.host_country AND m.medal = 'Silver') AS silver,
       (SELECT count(*) FROM edition_event_medals m WHERE m.edition_id = e.edition_id
          AND m.country = e.host_country AND m.medal = 'Bronze') AS bronze,
       (SELECT count(*) FROM edition_event_medals m WHERE m.edition_id = e.edition_id
          AND m.country = e.host_country AND m.medal IN ('Gold', 'Silver', 'Bronze')) AS total
FROM editions e WHERE e.host_country IS NOT NULL
"""


# Relative standard deviation of the distinct-count sketches: about 0.8% at
# 2^14 registers, so a 5% error lies beyond six standard deviations.
APPROX_RSD = 0.01


def approx_distinct_participants(awards: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct medal-winning participant names per edition (HyperLogLog++).

    Each task keeps one fixed-size sketch per edition and only the sketches
    are shuffled, so an edition holding a large share of the rows costs no
    more than any other.
    """
    return awards.groupBy("edition_id").agg(
        F.approx_count_distinct("participant", rsd).alias("participants")
    )


def approx_country_participants(awards: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct medal-winning participant names per country over all editions."""
    return (
        awards.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.approx_count_distinct("participant", rsd).alias("participants"))
    )


def host_advantage(editions: DataFrame, awards: DataFrame) -> DataFrame:
    """Each host country's share of the award rows at the editions it hosted, per season,
    against its share at the other editions of that season where it won anything.

    Columns: country, season, hosted (editions rows it hosted), host_medals,
    host_share, away_medals, away_share and lift (host over away share, NULL
    when either share is NULL or the away share is 0).  Awards are counted
    per edition and country before any join; an edition listed twice counts
    under each listing, as everywhere else.
    """
    counted = (
        awards.filter(F.col("country").isNotNull() & F.col("edition_id").isNotNull())
        .groupBy("edition_id", "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counted.groupBy("edition_id").agg(F.sum("n").alias("all_n"))
    listed = editions.filter(F.col("edition_id").isNotNull()).select("edition_id", "season", "host_country")
    home = (
        listed.filter(F.col("host_country").isNotNull())
        .join(counted.withColumnRenamed("country", "host_country"), ["edition_id", "host_country"], "left")
        .join(totals, "edition_id", "left")
        .groupBy(F.col("host_country").alias("country"), "season")
        .agg(
            F.count(F.lit(1)).alias("hosted"),
            F.sum(F.coalesce("n", F.lit(0))).alias("host_medals"),
            F.sum(F.coalesce("all_n", F.lit(0))).alias("_host_all"),
        )
    )
    away = (
        counted.join(totals, "edition_id")
        .join(listed, "edition_id")
        .filter(~F.col("country").eqNullSafe(F.col("host_country")))
        .groupBy("country", "season")
        .agg(F.sum("n").alias("away_medals"), F.sum("all_n").alias("_away_all"))
    )
    joined = home.join(away, ["country", "season"], "left")
    host_share = safe_ratio("host_medals", "_host_all")
    away_share = safe_ratio("away_medals", "_away_all")
    return joined.select(
        "country",
        "season",
        "hosted",
        "host_medals",
        host_share.alias("host_share"),
        F.coalesce("away_medals", F.lit(0).cast("bigint")).alias("away_medals"),
        away_share.alias("away_share"),
        F.try_divide(host_share, away_share).alias("lift"),
    )


HOST_ADVANTAGE_SQL = """
WITH c AS (
  SELECT edition_id, country, count(*) AS n FROM edition_event_medals
  WHERE country IS NOT NULL AND edition_id IS NOT NULL GROUP BY edition_id, country
),
t AS (SELECT edition_id, sum(n) AS all_n FROM c GROUP BY edition_id),
e AS (SELECT edition_id, season, host_country FROM editions WHERE edition_id IS NOT NULL),
home AS (
  SELECT e.host_country AS country, e.season, count(*) AS hosted,
         sum(coalesce(c.n, 0)) AS host_medals, sum(coalesce(t.all_n, 0)) AS host_all
  FROM e LEFT JOIN c ON c.edition_id = e.edition_id AND c.country = e.host_country
         LEFT JOIN t ON t.edition_id = e.edition_id
  WHERE e.host_country IS NOT NULL
  GROUP BY e.host_country, e.season
),
away AS (
  SELECT c.country, e.season, sum(c.n) AS away_medals, sum(t.all_n) AS away_all
  FROM c JOIN t ON t.edition_id = c.edition_id JOIN e ON e.edition_id = c.edition_id
  WHERE c.country IS DISTINCT FROM e.host_country
  GROUP BY c.country, e.season
)
SELECT h.country, h.season, h.hosted, h.host_medals::BIGINT AS host_medals,
       h.host_medals / nullif(h.host_all, 0) AS host_share,
       coalesce(a.away_medals, 0)::BIGINT AS away_medals,
       a.away_medals / nullif(a.away_all, 0) AS away_share,
       (h.host_medals / nullif(h.host_all, 0)) / nullif(a.away_medals / nullif(a.away_all, 0), 0) AS lift
FROM home h LEFT JOIN away a ON a.country = h.country AND a.season IS NOT DISTINCT FROM h.season
"""

HEAD_TO_HEAD_SQL = f"""
WITH best AS (
  SELECT edition_id, result_id, country,
         min(CASE medal WHEN 'Gold' THEN 1 WHEN 'Silver' THEN 2 ELSE 3 END) AS place
  FROM edition_event_medals
  WHERE country IS NOT NULL AND result_id IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze')
  GROUP BY ALL
)
SELECT r.country AS rival, count(*) AS events,
       count(*) FILTER (WHERE f.place < r.place) AS ahead,
       count(*) FILTER (WHERE f.place > r.place) AS behind,
       count(*) FILTER (WHERE f.place = r.place) AS level
FROM best f JOIN best r ON f.edition_id IS NOT DISTINCT FROM r.edition_id AND f.result_id = r.result_id
WHERE f.country = '{DEFAULT_FOCUS_COUNTRY}' AND r.country <> f.country
GROUP BY r.country
"""
