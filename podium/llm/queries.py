"""Each text operator applied to a whole stored table: functions of a session and a folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import bpe, clustering, collocations, exact_dedup, language_id, line_dedup, packing, quality_rules, sharding, simhash, token_counts, token_files
from podium.llm.common import documents, stored
from podium.llm.numbering import number_within
from podium.sources.workspace import shared_dir

SEQUENCE_TOKENS = 2048


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    model = quality_rules.fit(docs, "text", "lang")
    measured = stored(quality_rules.measure(docs, model, "text", "lang").drop("text"), "document-quality")
    return quality_rules.judge(measured, "lang").select(
        "doc_id", "measured.n_words", "measured.word_chars", "measured.n_symbols", "measured.n_dup_lines",
        "measured.n_repeat_words", "measured.base_failed", "kept", "measured.log_perplexity",
    )


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    Documents whose id has a CRC-32 divisible by five are held out: neither the
    models nor the limits for rejecting a text see their labels.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = documents(spark, root).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.fit(docs.where("NOT held_out"), "text", "lang")
    found = language_id.identify(docs.select("doc_id", "held_out", "text"), model, "text")
    judged = language_id.reject(stored(found.drop("text"), "document-language"), ~F.col("held_out"))
    return judged.select(
        "doc_id", "held_out", F.col("identified.language").alias("lang_pred"), "identified.score", "identified.bits", "rejected"
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    found = exact_dedup.groups(documents(spark, root), "doc_id", "text")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of every document and the group of near copies it belongs to."""
    docs = documents(spark, root).select("doc_id", "text")
    prints = stored(simhash.fingerprints(docs, "text").drop("text"), "document-fingerprints")
    linked = prints.join(simhash.link(prints, "doc_id", "fingerprint"), "fingerprint")
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    docs = documents(spark, root).select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, "doc_id", "text")


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """All documents in shards of near equal bytes, alike in source, language, length and id."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 16
    crc = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0))
    rows = documents(spark, root).select("doc_id", "source", "lang", "n_chars", size.alias("size"), crc.alias("text_crc32"))
    placed = stored(sharding.shard(rows, ["source", "lang", "n_chars", "doc_id"], "size", shards), "sharded")
    numbered = number_within(placed, "shard", F.xxhash64("doc_id", "text_crc32"), "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""

    def finish(ids: str, decoded: str) -> tuple:
        digests = (hashlib.sha256(s.encode()).hexdigest() for s in (ids, decoded))
        return (ids.count(" ") + 1 if ids else 0, *digests)

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return bpe.encode_and_decode(documents(spark, root), "doc_id", "text", tokenizer("word_bpe_49k.json"), finish, schema)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a sequence.

    Counts are kept per input folder, so a later run encodes only new texts.
    """
    cache = f"{shared_dir(spark)}/podium-llm/token-counts/{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    docs = documents(spark, root).select("doc_id", "text", n_bytes.alias("n_bytes"))
    counted = token_counts.count_tokens(docs, "text", tokenizer("word_bpe_49k.json"), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of equal length."""
    packed = packing.pack_documents(documents(spark, root), "doc_id", "text", tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    return packed.select(F.col("row_id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def characteristic_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Every language's phrases whose words belong together most."""
    found = collocations.collocations(documents(spark, root), "lang", "text", least=100, longest=5, top=2000)
    return found.select(
        F.col("group").alias("lang"), "rank", "phrase", F.col("count").alias("a"), F.col("left_count").alias("l"),
        F.col("right_count").alias("r"), F.col("words").alias("n"), "score",
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every sound vector, with how tight the cluster and the whole clustering are."""
    rows = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    points = clustering.whole_vectors(rows, "vec_id", "embedding", dimensions=64, scale=1024)
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found, centroids = clustering.cluster(points, order, clusters=8, rounds=10)
    found = stored(found, "vector-clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(i, total, sum(inertia.values()), digests[i]) for i, total in inertia.items()]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and checksum among all token ids, as read back from the files they were written to."""
    folder = f"{shared_dir(spark)}/podium-llm/token-files-{uuid.uuid4().hex}"
    token_files.write(documents(spark, root), "doc_id", "text", tokenizer("byte_bpe_50k.json"), folder)
    found = token_files.read(token_files.index(spark, folder), folder)
    n_tokens = (F.octet_length("ids") / 4).cast("bigint")
    return found.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
