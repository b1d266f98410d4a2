"""Streaming acquisition: keep award rows and the medal table current while
crawled pages keep arriving.

The job reads the crawl as a Structured Streaming source of fetches and, for
every micro-batch, appends to three logs kept under one folder, each
partitioned by micro-batch id:

* ``pages_log``    - fetches that became the current version of their URL in
  this batch, with the id of the fetch they replaced;
* ``awards_log``   - the award rows extracted from those pages, tagged with
  the fetch they came from;
* ``medal_deltas`` - award counts per edition, discipline, gender, country
  and medal: plus the new version's rows, minus the replaced version's.

A fetch becomes current only if it is newer (``fetched_at``, then
``page_id``) than the URL's current version after all earlier batches, so a
late fetch of an older version changes nothing, a failed fetch never
removes rows, and a URL seen for the first time is always added however late
it arrives.  A batch reads only earlier batches.  Each attempt at a batch
writes a fresh folder ``batch_id=<n>/attempt=<token>`` and then appends a
commit entry; readers take the newest committed attempt of every batch.  When
Spark replays a batch after a restart, the replay computes exactly what the
first attempt did and supersedes it, nothing is deleted, and a half-written
attempt is never read.  The stream's checkpoint guarantees every batch
commits.

The current award rows are the logged rows of each URL's current fetch; the
medal table is the net sum of the deltas joined to the editions and
disciplines of the current index pages.  Both are published as table
versions at the end of a batch.

A stream that runs for years keeps superseded page versions and one delta
set per batch.  ``compact_logs`` folds every batch but the newest into a
snapshot of the current state (current versions, their award rows, summed
deltas) written as a new generation of the logs; a generation log under the
root names the active one, so readers switch at once and an interrupted
compaction is never seen.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from podium.functions.columns import weighted_score
from podium.operators.html_tables import page_tables
from podium.plans import ingest
from podium.sources import schemas
from podium.sources.crawl import is_success, latest_page_fetch
from podium.sources.tables import is_missing, write_table

PAGES_LOG = "pages_log"
AWARDS_LOG = "awards_log"
MEDAL_DELTAS = "medal_deltas"

_BATCH = T.StructField("batch_id", T.LongType(), True)
_ATTEMPT = T.StructField("attempt", T.StringType(), True)
_COMMITS = "_commits"
_GENERATIONS = "_log_generations"
_GENERATION_SCHEMA = T.StructType(
    [T.StructField("generation", T.StringType(), True), T.StructField("newest_batch", T.LongType(), True)]
)
_COMMIT_SCHEMA = T.StructType([_BATCH, _ATTEMPT])
_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType(), True),
        T.StructField("page_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("html", T.StringType(), True),
        T.StructField("replaced_page_id", T.LongType(), True),
        _BATCH,
    ]
)
_AWARDS_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType(), True)]
    + list(schemas.EDITION_EVENT_MEDALS.fields)
    + [T.StructField("gender", T.StringType(), True), _BATCH]
)
_DELTA_KEYS = ["edition_id", "discipline_id", "gender", "country", "medal"]
_DELTAS_SCHEMA = T.StructType(
    [
        T.StructField("edition_id", T.LongType(), True),
        T.StructField("discipline_id", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("medal", T.StringType(), True),
        T.StructField("n", T.LongType(), True),
        _BATCH,
    ]
)
AWARD_COLUMNS = [f.name for f in schemas.EDITION_EVENT_MEDALS.fields] + ["gender"]


def fetch_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The crawl's fetches as a stream of new files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schemas.SITE_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _token() -> str:
    """A fresh name that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def log_folder(spark: SparkSession, root: str) -> str:
    """The folder holding the active generation of the logs under ``root``."""
    try:
        entries = spark.read.schema(_GENERATION_SCHEMA).parquet(f"{root}/{_GENERATIONS}")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return root
    newest = entries.agg(F.max("generation")).first()[0]
    return f"{root}/generations/{newest}" if newest else root


def _log(spark: SparkSession, logs: str, name: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest committed attempt of every batch of a log."""
    try:
        data = spark.read.schema(T.StructType([*schema.fields, _ATTEMPT])).parquet(f"{logs}/{name}")
        commits = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{logs}/{name}/{_COMMITS}")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)
    chosen = commits.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return data.join(chosen, ["batch_id", "attempt"], "left_semi").select(*schema.fieldNames())


def _commit(spark: SparkSession, logs: str, name: str, entries: DataFrame) -> None:
    entries.coalesce(1).write.mode("append").parquet(f"{logs}/{name}/{_COMMITS}")


def _write_batch(df: DataFrame, logs: str, name: str, batch_id: int) -> DataFrame:
    """Write one attempt at a batch of a log, commit it, and return it re-read."""
    spark = df.sparkSession
    attempt = _token()
    path = f"{logs}/{name}/batch_id={batch_id}/attempt={attempt}"
    df.write.mode("errorifexists").parquet(path)
    _commit(spark, logs, name, spark.createDataFrame([(batch_id, attempt)], _COMMIT_SCHEMA))
    return spark.read.schema(df.schema).parquet(path)


def _versions(spark: SparkSession, logs: str, before_batch: int | None = None) -> DataFrame:
    pages = _log(spark, logs, PAGES_LOG, _PAGES_SCHEMA).select("url", "page_id", "fetched_at", "batch_id")
    if before_batch is not None:
        pages = pages.filter(F.col("batch_id") < F.lit(before_batch))
    best = pages.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("v")
    )
    return best.select("url", F.col("v.page_id").alias("page_id"), F.col("v.fetched_at").alias("fetched_at"))


def current_versions(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame:
    """Per URL, the current fetch (``page_id``, ``fetched_at``) after the logged batches."""
    return _versions(spark, log_folder(spark, root), before_batch)


def _current_pages(spark: SparkSession, logs: str) -> DataFrame:
    pages = _log(spark, logs, PAGES_LOG, _PAGES_SCHEMA)
    ids = _versions(spark, logs).select("page_id")
    return pages.join(ids, "page_id", "left_semi").select("page_id", "url", "fetched_at", "html")


def current_pages(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every URL: page_id, url, fetched_at, html."""
    return _current_pages(spark, log_folder(spark, root))


def current_awards(spark: SparkSession, root: str) -> DataFrame:
    """The award rows of every URL's current fetch."""
    logs = log_folder(spark, root)
    awards = _log(spark, logs, AWARDS_LOG, _AWARDS_SCHEMA)
    ids = _versions(spark, logs).select("page_id")
    return awards.join(ids, "page_id", "left_semi").select(*AWARD_COLUMNS)


def _award_counts(awards: DataFrame, sign: int) -> DataFrame:
    return (
        awards.filter(F.col("country").isNotNull())
        .groupBy(*_DELTA_KEYS)
        .agg((F.count(F.lit(1)) * F.lit(sign)).alias("n"))
    )


def process_batch(batch: DataFrame, batch_id: int, root: str, track_medals: bool = True) -> None:
    """Apply one micro-batch of fetches to the logs under ``root`` (idempotent per batch id)."""
    spark = batch.sparkSession
    logs = log_folder(spark, root)
    newest = latest_page_fetch(batch.filter(is_success()))
    prior = _versions(spark, logs, before_batch=batch_id).withColumnsRenamed(
        {"page_id": "replaced_page_id", "fetched_at": "_prior_at"}
    )
    newer = F.struct("fetched_at", "page_id") > F.struct("_prior_at", "replaced_page_id")
    changed = (
        newest.join(prior, "url", "left")
        .filter(F.col("replaced_page_id").isNull() | newer)
        .select("url", "page_id", "fetched_at", "html", "replaced_page_id")
    )
    stored = _write_batch(changed, logs, PAGES_LOG, batch_id)
    awards = ingest.extract_event_medals(page_tables(stored), with_page_id=True)
    logged = _write_batch(awards, logs, AWARDS_LOG, batch_id)
    if not track_medals:
        return
    # The replaced fetches and the batches that logged them: the awards log is
    # joined on (batch_id, page_id), so only those batches' partitions are read.
    replaced = (
        stored.select(F.col("replaced_page_id").alias("page_id"))
        .filter(F.col("page_id").isNotNull())
        .join(
            _log(spark, logs, PAGES_LOG, _PAGES_SCHEMA)
            .filter(F.col("batch_id") < F.lit(batch_id))
            .select("page_id", "batch_id"),
            "page_id",
        )
    )
    earlier = _log(spark, logs, AWARDS_LOG, _AWARDS_SCHEMA)
    retracted = earlier.join(replaced, ["batch_id", "page_id"], "left_semi")
    deltas = (
        _award_counts(logged, 1)
        .unionByName(_award_counts(retracted, -1))
        .groupBy(*_DELTA_KEYS)
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") != 0)
    )
    _write_batch(deltas, logs, MEDAL_DELTAS, batch_id)
    write_table(_medal_table(spark, logs), root, "medal_table")


def streamed_medal_table(spark: SparkSession, root: str) -> DataFrame:
    """The medal table of the current crawl, from the net award counts.

    Editions and disciplines come from the current index pages
    (``/editions?page=N``) and sports page; an award of an edition listed
    twice counts under both listings, as in the batch medal table.
    """
    return _medal_table(spark, log_folder(spark, root))


def _medal_table(spark: SparkSession, logs: str) -> DataFrame:
    counts = (
        _log(spark, logs, MEDAL_DELTAS, _DELTAS_SCHEMA)
        .groupBy(*_DELTA_KEYS)
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") != 0)
    )
    pages = _current_pages(spark, logs).filter(
        F.col("url").startswith("/editions?page=") | (F.col("url") == F.lit("/sports"))
    )
    parsed = page_tables(pages)
    editions = (
        ingest.extract_editions(parsed)
        .select("edition_id", "year", "season")
        .filter(F.col("edition_id").isNotNull())
    )
    disciplines = (
        ingest.extract_disciplines(parsed)
        .select("discipline_id", "discipline")
        .filter(F.col("discipline_id").isNotNull())
    )
    joined = counts.join(editions, "edition_id", "left").join(disciplines, "discipline_id", "left")

    def medal_sum(medal: str):
        return F.sum(F.when(F.col("medal") == F.lit(medal), F.col("n")).otherwise(F.lit(0)))

    table = (
        joined.withColumn("year", F.coalesce(F.col("year"), F.lit(0)))
        .groupBy("year", "season", "discipline_id", "discipline", "gender", "country")
        .agg(
            medal_sum("Gold").alias("gold"),
            medal_sum("Silver").alias("silver"),
            medal_sum("Bronze").alias("bronze"),
        )
    )
    return table.select(
        "year",
        "season",
        "discipline_id",
        "discipline",
        "gender",
        "country",
        "gold",
        "silver",
        "bronze",
        (F.col("gold") + F.col("silver") + F.col("bronze")).alias("total"),
        weighted_score("gold", "silver", "bronze").alias("weighted"),
    )


def _write_generation(df: DataFrame, logs: str, name: str, schema: T.StructType) -> None:
    """Write a compacted log as one committed attempt per batch it keeps."""
    spark = df.sparkSession
    attempt = _token()
    path = f"{logs}/{name}"
    df.withColumn("attempt", F.lit(attempt)).write.partitionBy("batch_id", "attempt").mode(
        "errorifexists"
    ).parquet(path)
    written = spark.read.schema(T.StructType([*schema.fields, _ATTEMPT])).parquet(path)
    _commit(spark, logs, name, written.select("batch_id", "attempt").distinct())


def compact_logs(spark: SparkSession, root: str) -> int | None:
    """Fold every logged batch but the newest into a snapshot; return the newest batch id.

    The new generation keeps, for batches before the newest, only each URL's
    current version with its award rows (in the batches that logged them, so
    retraction still reads only the replaced pages' batches) and one summed
    delta set; the newest batch is copied whole, so a replay of it after a
    restart computes what it did before.  Only the newest batch can be
    replayed, since a micro-batch starts after the previous one committed.
    Run it while no stream writes to ``root``: a batch logged meanwhile makes
    the compaction fail without publishing.  Returns None when there is at
    most one batch.
    """
    src = log_folder(spark, root)
    pages = _log(spark, src, PAGES_LOG, _PAGES_SCHEMA)
    newest = pages.agg(F.max("batch_id")).first()[0]
    if not newest:
        return None
    current = _versions(spark, src, before_batch=newest).select("page_id")
    kept_pages = pages.filter(F.col("batch_id") < F.lit(newest)).join(current, "page_id", "left_semi").unionByName(
        pages.filter(F.col("batch_id") == F.lit(newest))
    )
    kept_awards = _log(spark, src, AWARDS_LOG, _AWARDS_SCHEMA).join(
        kept_pages.select("batch_id", "page_id"), ["batch_id", "page_id"], "left_semi"
    )
    deltas = _log(spark, src, MEDAL_DELTAS, _DELTAS_SCHEMA)
    folded = (
        deltas.filter(F.col("batch_id") < F.lit(newest))
        .groupBy(*_DELTA_KEYS)
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") != 0)
        .withColumn("batch_id", F.lit(newest - 1).cast("long"))
        .unionByName(deltas.filter(F.col("batch_id") == F.lit(newest)))
    )
    target = f"{root}/generations/{_token()}"
    _write_generation(kept_pages, target, PAGES_LOG, _PAGES_SCHEMA)
    _write_generation(kept_awards, target, AWARDS_LOG, _AWARDS_SCHEMA)
    _write_generation(folded, target, MEDAL_DELTAS, _DELTAS_SCHEMA)
    if _log(spark, src, PAGES_LOG, _PAGES_SCHEMA).agg(F.max("batch_id")).first()[0] != newest:
        raise RuntimeError(f"a batch was logged under {root} while compacting; run it again when no stream writes")
    entry = spark.createDataFrame([(target.rsplit("/", 1)[1], newest)], _GENERATION_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{root}/{_GENERATIONS}")
    return newest


def start(
    fetches: DataFrame,
    root: str,
    checkpoint: str,
    track_medals: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming acquisition of ``fetches`` into the logs under ``root``.

    ``available_now`` processes what has arrived and stops (an incremental
    job run on a schedule); otherwise the query keeps running.
    """
    writer = (
        fetches.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, root, track_medals))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def publish_current_awards(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current award rows as table ``awards`` under ``root`` and return it."""
    return write_table(current_awards(spark, root), root, "awards")

