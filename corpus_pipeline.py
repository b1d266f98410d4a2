"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes the session, the documents its predecessor kept and the input
folder.  All but the last return rows with the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import exact_dedup, language_id, packing, quality_rules, simhash
from podium.llm.common import documents, free_name, stored
from podium.llm.queries import SEQUENCE_TOKENS, tokenizer


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or read unlike their language."""
    measured, kept = free_name(docs.columns, "measured"), free_name(docs.columns, "kept")
    model = quality_rules.fit(docs, "text", "lang")
    rows = stored(quality_rules.measure(docs, model, "text", "lang", measured), "measured-documents")
    return quality_rules.judge(rows, "lang", measured, kept).where(kept).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those written in none of the labelled languages."""
    found, rejected = free_name(docs.columns, "identified"), free_name(docs.columns, "rejected")
    model = language_id.fit(docs, "text", "lang")
    rows = stored(language_id.identify(docs, model, "text", found), "identified-documents")
    return language_id.reject(rows, F.col("lang").isNotNull(), found, rejected).where(~F.col(rejected)).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.drop_near_copies(docs, "doc_id", "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    packed = packing.pack_documents(docs, "doc_id", "text", tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    return packed.withColumnRenamed("row_id", "doc_id")


STAGES = [
    ("quality rules", keep_good_text),
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of the documents below ``root`` that pass all stages."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
