"""The streaming acquisition against the batch extractors, across restarts."""

import os

import pyarrow.parquet as pq
import pytest

from compare import rows_of
from podium.operators.html_tables import page_tables
from podium.plans import curate, ingest
from podium.sources import crawl, tables
from podium.streaming import crawl_stream


def _arrivals(root, folder, parts):
    """Cut the crawl into files by page_id (arrival order); file i arrives i-th."""
    t = pq.read_table(os.path.join(root, "site_pages.parquet")).sort_by("page_id")
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def streamed(spark, data_dir, tmp_path_factory):
    root = os.path.join(data_dir, "sf0.01")
    staged = tmp_path_factory.mktemp("arrivals")
    files = _arrivals(root, str(staged), 6)
    landing = tmp_path_factory.mktemp("landing")
    out = str(tmp_path_factory.mktemp("stream"))
    checkpoint = f"{out}/_checkpoint"

    def run():
        q = crawl_stream.start(
            crawl_stream.fetch_stream(spark, str(landing), max_files_per_trigger=1), out, checkpoint
        )
        q.awaitTermination()

    # First run sees two files, then stops; the rest arrive before the restart.
    for f in files[:2]:
        os.link(f, landing / os.path.basename(f))
    run()
    for f in files[2:]:
        os.link(f, landing / os.path.basename(f))
    run()
    run()
    return root, out


def test_stream_awards_equal_batch_extraction(spark, streamed):
    root, out = streamed
    latest = crawl.latest_page_fetch(tables.read_table(spark, root, "site_pages"))
    want = rows_of(ingest.extract_event_medals(page_tables(latest)))
    assert rows_of(crawl_stream.current_awards(spark, out)) == want
    assert rows_of(crawl_stream.publish_current_awards(spark, out)) == want


def test_stream_medal_table_equals_batch_medal_table(spark, streamed):
    root, out = streamed
    latest = crawl.latest_page_fetch(tables.read_table(spark, root, "site_pages"))
    parsed = page_tables(latest)
    want = curate.medal_table(
        curate.medal_details(
            ingest.extract_event_medals(parsed).drop("gender"),
            ingest.enriched_editions(parsed),
            ingest.extract_disciplines(parsed),
        )
    )
    assert rows_of(tables.read_table(spark, out, "medal_table")) == rows_of(want)


def test_stream_saw_late_and_replaced_fetches(spark, streamed):
    _, out = streamed
    pages = spark.read.parquet(f"{out}/pages_log")
    assert pages.select("batch_id").distinct().count() == 6
    assert pages.filter("replaced_page_id IS NOT NULL").count() > 0


def test_replayed_batch_changes_nothing(spark, streamed):
    root, out = streamed
    before_awards = rows_of(crawl_stream.current_awards(spark, out))
    before_table = rows_of(tables.read_table(spark, out, "medal_table"))
    pages = spark.read.parquet(f"{out}/pages_log")
    last = pages.agg({"batch_id": "max"}).collect()[0][0]
    # Replay the last batch from the fetches that arrived in it.
    arrived = spark.read.parquet(f"{out}/pages_log").filter(f"batch_id = {last}").select("page_id")
    fetches = tables.read_table(spark, root, "site_pages").join(arrived, "page_id", "left_semi")
    crawl_stream.process_batch(fetches, last, out)
    assert rows_of(crawl_stream.current_awards(spark, out)) == before_awards
    assert rows_of(tables.read_table(spark, out, "medal_table")) == before_table


@pytest.fixture(scope="module")
def compacted(spark, data_dir, tmp_path_factory):
    """The same arrivals over three runs, with the logs compacted after each of the first two."""
    root = os.path.join(data_dir, "sf0.01")
    staged = tmp_path_factory.mktemp("arrivals-compacted")
    files = _arrivals(root, str(staged), 6)
    landing = tmp_path_factory.mktemp("landing-compacted")
    out = str(tmp_path_factory.mktemp("stream-compacted"))
    checkpoint = f"{out}/_checkpoint"
    folded = []

    def run(arriving):
        for f in arriving:
            os.link(f, landing / os.path.basename(f))
        q = crawl_stream.start(
            crawl_stream.fetch_stream(spark, str(landing), max_files_per_trigger=1), out, checkpoint
        )
        q.awaitTermination()

    run(files[:2])
    folded.append(crawl_stream.compact_logs(spark, out))
    run(files[2:4])
    folded.append(crawl_stream.compact_logs(spark, out))
    run(files[4:])
    return root, out, folded


def test_compacted_stream_equals_batch_results(spark, compacted):
    root, out, folded = compacted
    assert folded == [1, 3]
    latest = crawl.latest_page_fetch(tables.read_table(spark, root, "site_pages"))
    parsed = page_tables(latest)
    assert rows_of(crawl_stream.current_awards(spark, out)) == rows_of(ingest.extract_event_medals(parsed))
    want = curate.medal_table(
        curate.medal_details(
            ingest.extract_event_medals(parsed).drop("gender"),
            ingest.enriched_editions(parsed),
            ingest.extract_disciplines(parsed),
        )
    )
    assert rows_of(tables.read_table(spark, out, "medal_table")) == rows_of(want)
    assert rows_of(crawl_stream.streamed_medal_table(spark, out)) == rows_of(want)


def test_compaction_drops_superseded_versions(spark, compacted):
    _, out, _ = compacted
    logs = crawl_stream.log_folder(spark, out)
    assert logs != out
    kept = spark.read.parquet(f"{logs}/pages_log").filter("batch_id < 3").select("page_id")
    # Every version logged in batches 0-2, over the first log and all generations.
    logged = spark.read.parquet(f"{out}/pages_log").select("page_id", "batch_id", "replaced_page_id")
    for generation in spark.read.parquet(f"{out}/_log_generations").collect():
        logged = logged.unionByName(
            spark.read.parquet(f"{out}/generations/{generation['generation']}/pages_log").select(
                "page_id", "batch_id", "replaced_page_id"
            )
        )
    logged = logged.filter("batch_id < 3")
    assert logged.filter("replaced_page_id IS NOT NULL").count() > 0
    assert kept.count() < logged.select("page_id").distinct().count()
    # Nothing a later batch can still replace was dropped.
    current = crawl_stream.current_versions(spark, out, before_batch=3).select("page_id")
    assert current.join(kept, "page_id", "left_anti").count() == 0


def test_replay_after_compaction_changes_nothing(spark, compacted):
    root, out, _ = compacted
    before_awards = rows_of(crawl_stream.current_awards(spark, out))
    before_table = rows_of(tables.read_table(spark, out, "medal_table"))
    # Fold again, then replay the newest batch as a restart would.
    assert crawl_stream.compact_logs(spark, out) == 5
    logs = crawl_stream.log_folder(spark, out)
    assert rows_of(crawl_stream.current_awards(spark, out)) == before_awards
    assert rows_of(crawl_stream.streamed_medal_table(spark, out)) == before_table
    arrived = spark.read.parquet(f"{logs}/pages_log").filter("batch_id = 5").select("page_id")
    fetches = tables.read_table(spark, root, "site_pages").join(arrived, "page_id", "left_semi")
    assert fetches.count() > 0
    crawl_stream.process_batch(fetches, 5, out)
    assert rows_of(crawl_stream.current_awards(spark, out)) == before_awards
    assert rows_of(tables.read_table(spark, out, "medal_table")) == before_table
