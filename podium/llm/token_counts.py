"""Token counts of texts, remembered by digest so that no text is encoded twice."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm import encoding
from podium.llm.encoding import count

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def _read_cache(docs: DataFrame, cache: str, version: str) -> DataFrame:
    """Counts of one tokenizer version; two runs may have stored the same text."""
    spark = docs.sparkSession
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    return rows.where(F.col("tokenizer") == version).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, text: str, tokenizer: str, cache: str, into: str = "n_tokens") -> DataFrame:
    """``docs`` without ``text`` but with bigint ``into``, the number of tokens of each whole text.

    ``tokenizer`` is a file of the tokenizers or sentencepiece library and
    ``cache`` a folder that executors share.  Texts are looked up there by the
    SHA-256 of their content (null reads as empty) and of the tokenizer file;
    each different text that is missing is encoded once and appended.  A column
    already named ``into`` is replaced.
    """
    version = encoding.digest(tokenizer)
    shared = encoding.share(docs.sparkSession, tokenizer)
    content = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.unhex(F.sha2(content, 256)).alias("digest"), content.alias("content"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(count(shared.value, (t.as_py() for t in batch.column(1))), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["digest", "n_tokens"])

    once = texts.groupBy("digest").agg(F.any_value("content").alias("content"))
    missing = once.join(_read_cache(docs, cache, version), "digest", "left_anti").select("digest", "content")
    counted = missing.mapInArrow(run, "digest binary, n_tokens bigint")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    keyed = docs.drop(into).withColumn("_digest", F.unhex(F.sha2(content, 256))).drop(text)
    known = _read_cache(docs, cache, version).select(F.col("digest").alias("_digest"), F.col("n_tokens").alias(into))
    return keyed.join(known, "_digest").drop("_digest")
