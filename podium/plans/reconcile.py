"""Reconciliation of scraped detail rows against the site's published summaries.

Each check returns the offending rows; an empty result means the two sides
agree.  Both sides are aggregated to one row per key before they are joined,
so the join only ever sees summary-sized inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import leading_int, medal_count, spaced_int

_COUNTS = ["gold", "silver", "bronze", "total"]


def declared_discipline_count(editions: DataFrame) -> DataFrame:
    """edition_id and the discipline count its medal-events note declares ('58 in 12 ...' gives 12)."""
    return editions.select("edition_id", spaced_int("medal_events_note").alias("declared"))


def declared_event_count(editions: DataFrame) -> DataFrame:
    """edition_id and the event count its medal-events note declares ('58 in 12 ...' gives 58)."""
    return editions.select("edition_id", leading_int("medal_events_note").alias("declared"))


def counted_per_edition(details: DataFrame) -> DataFrame:
    """Detail rows per edition id; repeats count and a NULL id is its own group."""
    return details.groupBy("edition_id").agg(F.count(F.lit(1)).alias("counted"))


def check_counts(details: DataFrame, declared: DataFrame, null_safe: bool = False) -> DataFrame:
    """Editions whose counted detail rows differ from the declared count.

    By default only editions with both a count and a declaration are
    compared, as an equality test against NULL is never true.  With
    ``null_safe`` every editions row is paired with its count (NULL when it
    has no detail rows), counted ids without an editions row are kept, and
    NULL is unequal to any number.
    """
    counted = counted_per_edition(details).withColumnRenamed("edition_id", "_counted_id")
    if not null_safe:
        joined = declared.join(counted, F.col("edition_id") == F.col("_counted_id"), "inner")
        return joined.filter(F.col("counted") != F.col("declared")).select(
            "edition_id", "counted", "declared"
        )
    joined = declared.join(counted, F.col("edition_id") == F.col("_counted_id"), "full")
    return joined.filter(~F.col("counted").eqNullSafe(F.col("declared"))).select(
        F.coalesce("edition_id", "_counted_id").alias("edition_id"), "counted", "declared"
    )


def check_discipline_counts(
    edition_disciplines: DataFrame, editions: DataFrame, null_safe: bool = False
) -> DataFrame:
    return check_counts(edition_disciplines, declared_discipline_count(editions), null_safe)


def check_event_counts(
    edition_events: DataFrame, editions: DataFrame, null_safe: bool = False
) -> DataFrame:
    return check_counts(edition_events, declared_event_count(editions), null_safe)


def check_counts_null_safe(
    edition_disciplines: DataFrame, edition_events: DataFrame, editions: DataFrame
) -> DataFrame:
    """Both count checks with missing sides reported, tagged by check."""
    disciplines = check_discipline_counts(edition_disciplines, editions, null_safe=True)
    events = check_event_counts(edition_events, editions, null_safe=True)
    return disciplines.select(F.lit("disciplines").alias("check"), "*").unionByName(
        events.select(F.lit("events").alias("check"), "*")
    )


def counted_medals(awards: DataFrame, keys: list[str]) -> DataFrame:
    """Gold, silver, bronze rows and their sum per key (NULL keys form groups)."""
    counted = awards.groupBy(*keys).agg(
        medal_count("medal", "Gold").alias("gold_counted"),
        medal_count("medal", "Silver").alias("silver_counted"),
        medal_count("medal", "Bronze").alias("bronze_counted"),
    )
    return counted.withColumn(
        "total_counted",
        F.col("gold_counted") + F.col("silver_counted") + F.col("bronze_counted"),
    )


def check_medal_totals(
    awards: DataFrame, summary: DataFrame, keys: list[str] | None = None
) -> DataFrame:
    """Award rows per key against the published medal table; mismatching pairs only.

    A full outer join on plain equality, so NULL keys never match and
    unawarded medals (NULL country) always show.  A missing side counts as
    0, as do NULL published counts.
    """
    keys = keys or ["edition_id", "country"]
    counted = counted_medals(awards, keys).withColumnsRenamed({k: f"_c_{k}" for k in keys})
    declared = summary.select(*keys, *[F.col(c).cast("bigint").alias(c) for c in _COUNTS])
    cond = None
    for k in keys:
        c = F.col(f"_c_{k}") == F.col(k)
        cond = c if cond is None else cond & c
    joined = counted.join(declared, cond, "full")
    zero = F.lit(0).cast("bigint")
    filled = joined.select(
        *[F.coalesce(F.col(k), F.col(f"_c_{k}")).alias(k) for k in keys],
        *[F.coalesce(F.col(f"{c}_counted"), zero).alias(f"{c}_counted") for c in _COUNTS],
        *[F.coalesce(F.col(c), zero).alias(c) for c in _COUNTS],
    )
    differs = None
    for c in _COUNTS:
        d = F.col(f"{c}_counted") != F.col(c)
        differs = d if differs is None else differs | d
    return filled.filter(differs)


def check_discipline_medal_totals(awards: DataFrame, summary: DataFrame) -> DataFrame:
    """As check_medal_totals, per edition, discipline and country."""
    return check_medal_totals(awards, summary, ["edition_id", "discipline_id", "country"])


CHECK_DISCIPLINE_COUNTS_SQL = """
WITH esd AS (SELECT edition_id, count(*) AS counted FROM edition_disciplines GROUP BY edition_id)
SELECT e.edition_id, esd.counted,
       TRY_CAST(nullif(trim(regexp_extract(e.medal_events_note, ' [0-9]+ ')), '') AS INTEGER) AS declared
FROM esd FULL OUTER JOIN editions e ON esd.edition_id = e.edition_id
WHERE esd.counted <> TRY_CAST(nullif(trim(regexp_extract(e.medal_events_note, ' [0-9]+ ')), '') AS INTEGER)
"""

CHECK_EVENT_COUNTS_SQL = """
WITH esd AS (SELECT edition_id, count(*) AS counted FROM edition_events GROUP BY edition_id)
SELECT e.edition_id, esd.counted,
       TRY_CAST(nullif(regexp_extract(e.medal_events_note, '^[0-9]+'), '') AS INTEGER) AS declared
FROM esd FULL OUTER JOIN editions e ON esd.edition_id = e.edition_id
WHERE esd.counted <> TRY_CAST(nullif(regexp_extract(e.medal_events_note, '^[0-9]+'), '') AS INTEGER)
"""

CHECK_COUNTS_NULL_SAFE_SQL = """
WITH dc AS (SELECT edition_id, count(*) AS counted FROM edition_disciplines GROUP BY edition_id),
ec AS (SELECT edition_id, count(*) AS counted FROM edition_events GROUP BY edition_id),
d AS (
  SELECT 'disciplines' AS "check", coalesce(e.edition_id, dc.edition_id) AS edition_id, dc.counted,
         TRY_CAST(nullif(trim(regexp_extract(e.medal_events_note, ' [0-9]+ ')), '') AS INTEGER) AS declared
  FROM editions e FULL OUTER JOIN dc ON e.edition_id = dc.edition_id
),
v AS (
  SELECT 'events' AS "check", coalesce(e.edition_id, ec.edition_id) AS edition_id, ec.counted,
         TRY_CAST(nullif(regexp_extract(e.medal_events_note, '^[0-9]+'), '') AS INTEGER) AS declared
  FROM editions e FULL OUTER JOIN ec ON e.edition_id = ec.edition_id
)
SELECT * FROM d WHERE counted IS DISTINCT FROM declared
UNION ALL
SELECT * FROM v WHERE counted IS DISTINCT FROM declared
"""

CHECK_MEDAL_TOTALS_SQL = """
WITH sdf AS (
  SELECT edition_id, country,
         count(*) FILTER (WHERE medal = 'Gold') AS g,
         count(*) FILTER (WHERE medal = 'Silver') AS s,
         count(*) FILTER (WHERE medal = 'Bronze') AS b
  FROM edition_event_medals GROUP BY edition_id, country
),
j AS (
  SELECT coalesce(ems.edition_id, sdf.edition_id) AS edition_id,
         coalesce(ems.country, sdf.country) AS country,
         coalesce(sdf.g, 0)::BIGINT AS gold_counted, coalesce(sdf.s, 0)::BIGINT AS silver_counted,
         coalesce(sdf.b, 0)::BIGINT AS bronze_counted,
         (coalesce(sdf.g, 0) + coalesce(sdf.s, 0) + coalesce(sdf.b, 0))::BIGINT AS total_counted,
         coalesce(ems.gold, 0)::BIGINT AS gold, coalesce(ems.silver, 0)::BIGINT AS silver,
         coalesce(ems.bronze, 0)::BIGINT AS bronze, coalesce(ems.total, 0)::BIGINT AS total
  FROM sdf FULL OUTER JOIN edition_medal_summary ems
    ON sdf.edition_id = ems.edition_id AND sdf.country = ems.country
)
SELECT * FROM j
WHERE gold_counted <> gold OR silver_counted <> silver OR bronze_counted <> bronze OR total_counted <> total
"""

CHECK_DISCIPLINE_MEDAL_TOTALS_SQL = """
WITH sdf AS (
  SELECT edition_id, discipline_id, country,
         count(*) FILTER (WHERE medal = 'Gold') AS g,
         count(*) FILTER (WHERE medal = 'Silver') AS s,
         count(*) FILTER (WHERE medal = 'Bronze') AS b
  FROM edition_event_medals GROUP BY edition_id, discipline_id, country
),
j AS (
  SELECT coalesce(ems.edition_id, sdf.edition_id) AS edition_id,
         coalesce(ems.discipline_id, sdf.discipline_id) AS discipline_id,
         coalesce(ems.country, sdf.country) AS country,
         coalesce(sdf.g, 0)::BIGINT AS gold_counted, coalesce(sdf.s, 0)::BIGINT AS silver_counted,
         coalesce(sdf.b, 0)::BIGINT AS bronze_counted,
         (coalesce(sdf.g, 0) + coalesce(sdf.s, 0) + coalesce(sdf.b, 0))::BIGINT AS total_counted,
         coalesce(ems.gold, 0)::BIGINT AS gold, coalesce(ems.silver, 0)::BIGINT AS silver,
         coalesce(ems.bronze, 0)::BIGINT AS bronze, coalesce(ems.total, 0)::BIGINT AS total
  FROM sdf FULL OUTER JOIN edition_discipline_medal_summary ems
    ON sdf.edition_id = ems.edition_id AND sdf.discipline_id = ems.discipline_id
   AND sdf.country = ems.country
)
SELECT * FROM j
WHERE gold_counted <> gold OR silver_counted <> silver OR bronze_counted <> bronze OR total_counted <> total
"""
