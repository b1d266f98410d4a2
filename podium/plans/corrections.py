"""Award rows held against the published medal tables: why counts differ, and codes that can be put right."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.spreading import tasks_for

MEDALS = {"Gold": "gold", "Silver": "silver", "Bronze": "bronze"}
"""Medal names of award rows, with the column that publishes their number."""
AWARD = ["edition_id", "discipline_id", "result_id", "event", "medal", "participant", "country"]
TEAM = ["edition_id", "discipline_id", "result_id", "medal"]


def _published(summary: DataFrame, keys: list[str]) -> DataFrame:
    """The largest published number per ``keys`` and medal; keys with a NULL are left out."""
    known = summary.dropna(subset=keys).groupBy(*keys).agg(*[F.max(c).alias(c) for c in MEDALS.values()])
    return known.unpivot(keys, [F.col(c).alias(m) for m, c in MEDALS.items()], "medal", "published")


def explain_medal_mismatches(awards: DataFrame, summary: DataFrame) -> DataFrame:
    """What makes up each difference between counted award rows and the published medals.

    ``repeated`` counts rows stored more than once, ``team_members`` further winners
    of the same medal; ``unexplained`` is what then remains of the difference, below
    0 when winners are missing.  Rows are counted in steps, each with map-side
    partial counts, so an edition holding most rows isn't gathered in one task.
    """
    group = ["edition_id", "country", "medal"]
    sound = awards.select(AWARD).dropna(subset=["edition_id", "country"]).where(F.col("medal").isin(*MEDALS))
    rows = sound.groupBy(AWARD).agg(F.count(F.lit(1)).alias("n"))
    medals = rows.groupBy(*group, "discipline_id", "result_id", "event").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("different"))
    counts = medals.groupBy(group).agg(F.sum("n").alias("counted"), F.sum("different").alias("different"), F.count(F.lit(1)).alias("won"))
    both = counts.join(_published(summary, ["edition_id", "country"]), group, "full").fillna(0, ["counted", "different", "won", "published"])
    return both.select(
        *group, "counted", (F.col("counted") - F.col("different")).alias("repeated"), (F.col("different") - F.col("won")).alias("team_members"),
        F.col("published").cast("bigint").alias("published"), (F.col("won") - F.col("published")).cast("bigint").alias("unexplained"),
    ).where("counted != published OR unexplained != 0")


def repair_award_countries(awards: DataFrame, summary: DataFrame) -> DataFrame:
    """Every award row with its country put right where its team leaves no doubt, and ``status``.

    A code is ``confirmed`` when the discipline's published medal table gives that
    country such a medal.  Another code is ``repaired`` when the rows of the same
    result and medal hold exactly one confirmed code, else ``doubtful``.  Rows without
    a code have no status.  ``stored_country`` keeps the code as stored.

    Awards and medal tables are dealt by page, so one shuffle serves the comparison
    and the teams.  Rows that name no page have no published table and no team.
    """
    page = ["edition_id", "discipline_id"]
    tasks = tasks_for(awards)
    winners = (
        summary.dropna(subset=[*page, "country"]).where(F.greatest(*MEDALS.values()) > 0).select(*page, "country", *MEDALS.values())
        .repartition(tasks, *page).groupBy(*page)
        .agg(*[F.collect_set(F.when(F.col(c) > 0, F.col("country"))).alias(f"{c}_winners") for c in MEDALS.values()])
    )
    on_page = F.col("edition_id").isNotNull() & F.col("discipline_id").isNotNull()
    rows = awards.select(AWARD).where(on_page).repartition(tasks, *page).join(winners, page, "left")
    published = F.coalesce(*[F.when(F.col("medal") == m, F.col(f"{c}_winners")) for m, c in MEDALS.items()])
    checked = rows.select(*AWARD, F.coalesce(F.array_contains(published, F.col("country")), F.lit(False)).alias("confirmed"))
    code, team = F.when(F.col("confirmed"), F.col("country")), Window.partitionBy(*TEAM)
    known = checked.select("*", F.min(code).over(team).alias("team_country"), F.max(code).over(team).alias("other"))
    certain = F.col("result_id").isNotNull() & F.col("medal").isNotNull() & (F.col("team_country") == F.col("other"))
    doubted = F.col("country").isNotNull() & ~F.col("confirmed")
    status = F.when(F.col("confirmed"), "confirmed").when(doubted & certain, "repaired").when(doubted, "doubtful")
    country = F.when(status == "repaired", F.col("team_country")).otherwise(F.col("country"))
    stored = F.col("country").alias("stored_country")
    elsewhere = awards.select(AWARD).where(~on_page).select(*AWARD, stored, F.when(F.col("country").isNotNull(), "doubtful").alias("status"))
    return known.select(*AWARD[:-1], country.alias("country"), stored, status.alias("status")).union(elsewhere)


EXPLAIN_MEDAL_MISMATCHES_SQL = """
WITH a AS (
  SELECT edition_id, discipline_id, result_id, event, medal, participant, country FROM edition_event_medals
  WHERE edition_id IS NOT NULL AND country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze')
),
c AS (SELECT edition_id, country, medal, count(*) AS counted FROM a GROUP BY ALL),
d AS (SELECT edition_id, country, medal, count(*) AS n FROM (SELECT DISTINCT * FROM a) GROUP BY ALL),
w AS (SELECT edition_id, country, medal, count(*) AS n FROM (SELECT DISTINCT edition_id, country, medal, discipline_id, result_id, event FROM a) GROUP BY ALL),
p AS (
  SELECT edition_id, country, medal, coalesce(max(n), 0) AS published FROM (
    SELECT edition_id, country, 'Gold' AS medal, gold AS n FROM edition_medal_summary
    UNION ALL SELECT edition_id, country, 'Silver', silver FROM edition_medal_summary
    UNION ALL SELECT edition_id, country, 'Bronze', bronze FROM edition_medal_summary
  ) WHERE edition_id IS NOT NULL AND country IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT edition_id, country, medal, coalesce(counted, 0) AS counted, coalesce(counted - d.n, 0) AS repeated,
         coalesce(d.n - w.n, 0) AS team_members, coalesce(published, 0)::BIGINT AS published,
         (coalesce(w.n, 0) - coalesce(published, 0))::BIGINT AS unexplained
  FROM c JOIN d USING (edition_id, country, medal) JOIN w USING (edition_id, country, medal)
  FULL JOIN p USING (edition_id, country, medal)
) WHERE counted <> published OR unexplained <> 0
"""

REPAIR_AWARD_COUNTRIES_SQL = """
WITH a AS (
  SELECT edition_id, discipline_id, result_id, event, medal, participant, country,
    EXISTS (
      SELECT 1 FROM edition_discipline_medal_summary s
      WHERE s.edition_id = m.edition_id AND s.discipline_id = m.discipline_id AND s.country = m.country
        AND CASE m.medal WHEN 'Gold' THEN s.gold WHEN 'Silver' THEN s.silver WHEN 'Bronze' THEN s.bronze END > 0
    ) AS confirmed
  FROM edition_event_medals m
),
t AS (
  SELECT edition_id, discipline_id, result_id, medal, min(country) AS code FROM a WHERE confirmed
  GROUP BY ALL HAVING count(DISTINCT country) = 1
)
SELECT a.edition_id, a.discipline_id, a.result_id, a.event, a.medal, a.participant,
       CASE WHEN a.country IS NOT NULL AND NOT a.confirmed THEN coalesce(t.code, a.country) ELSE a.country END AS country,
       a.country AS stored_country
FROM a LEFT JOIN t ON t.edition_id = a.edition_id AND t.discipline_id = a.discipline_id AND t.result_id = a.result_id AND t.medal = a.medal
"""
