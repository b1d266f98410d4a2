"""Shards, gapless numbers and threads of messages."""

import os

from pyspark.sql import functions as F

from podium.llm import numbering, quotations, sharding
from podium.llm.common import stored


def test_shards_are_even(spark):
    # A third of all rows share one source.
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 17}", i * 7 % 1000 if i % 11 else None, 100 + i % 50) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, n bigint, size bigint")
    placed = sharding.shard(docs, ["source", "n", "doc_id"], "size", shards=7).groupBy("shard").agg(F.sum("size").alias("s")).collect()
    sizes = [r.s for r in placed]
    assert sorted(r.shard for r in placed) == list(range(7))
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 7 + 300
    by_target = sharding.shard(docs, ["n"], "size", target_bytes=sum(sizes) // 4 + 1)
    assert by_target.select("shard").distinct().count() == 4
    assert sharding.shard(docs.limit(0), ["n"], "size", shards=4).count() == 0
    assert sharding.shard(docs.limit(2), ["n"], "size", shards=4).count() == 2


def test_numbers_are_gapless(spark, monkeypatch):
    monkeypatch.setattr(numbering, "BLOCK_ROWS", 50)
    rows = stored(spark.range(1000).select("id", (F.col("id") % 3 * (F.col("id") % 2)).alias("g")), "t")
    found = {}
    for r in numbering.number_within(rows, "g", F.xxhash64("id"), "n").collect():
        found.setdefault(r.g, []).append(r.n)
    assert all(sorted(n) == list(range(len(n))) for n in found.values())


def test_threads(spark):
    # Made-up messages.
    rows = [
        (1, "Shall we meet\non Monday?\n\nBring cake."),
        (2, "> Shall we meet on\n> Monday?\n\nYes."),
        (3, ">> Shall we meet\n>> on Monday?\n> Yes.\nGood."),
        (4, "> Bring   cake.\nWhich?"),
        (5, "> never written\nHello"),
        (6, None), (None, "Yes."), (7, ""), (8, "> Good.\n> > Yes.\n\n"), (9, "Yes."), (10, "> Yes.\nFine."),
    ]
    docs = spark.createDataFrame(rows, "id bigint, body string")
    found = {r.message_id: r for r in quotations.conversations(docs, "id", "id", "body").collect()}
    assert len(found) == len(rows)
    assert {i: r.parent_id for i, r in found.items() if r.parent_id} == {2: 1, 3: 2, 4: 1, 8: 3, 10: 9}
    assert {i: r.conversation_id for i, r in found.items() if r.depth} == {2: 1, 3: 1, 4: 1, 8: 1, 10: 9}
    assert found[8].depth == 3 and found[3].text == "Good." and found[8].text == "" and found[6].text is None
    assert quotations.conversations(docs.limit(0), "id", "id", "body").count() == 0


def test_long_and_short_threads(spark):
    # Made-up messages: one thread of 21, and replies to its sixth message.
    rows = [(i, f"> text {i - 1}\ntext {i}" if i else "text 0") for i in range(21)] + [(i, "> text 5\nme too") for i in range(30, 33)]
    docs = spark.createDataFrame(rows, "id bigint, body string")
    found = {r.message_id: (r.conversation_id, r.depth) for r in quotations.conversations(docs, "id", "id", "body").collect()}
    assert found == {i: (0, i if i < 21 else 6) for i, _ in rows}


def test_pipeline_keeps_clean_documents(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, sf0001), "t")
        assert kept.columns == docs.columns
    assert 0.6 * docs.count() < kept.count() < docs.count()
    assert kept.exceptAll(docs).count() == 0
    packed = corpus_pipeline.pack_sequences(spark, kept, sf0001)
    assert packed.select("doc_id").distinct().count() == kept.count()
