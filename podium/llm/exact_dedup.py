"""Exact duplicates of texts, found without gathering a group of copies in one task.

Copies are first combined where they are read, then per salted digest, and the
winners of the salts are combined for each digest.  Rows are only ever combined
when their whole texts are equal; a digest merely decides where they meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.common import free_name, stored

SALTS = 16


def _digest(text: Column, bits: int) -> Column:
    """SHA-256 of a text, shortened to its first ``bits`` bits in whole hex digits."""
    return F.substring(F.sha2(text, 256), 1, bits // 4)


def _combine(rows: DataFrame, salted: list[Column], *winner: Column, again: list[Column]) -> DataFrame:
    """One row per digest and text: first for every salt, then over the salts."""
    return rows.groupBy("digest", *salted, "content").agg(*winner).groupBy("digest", "content").agg(*again)


def groups(docs: DataFrame, doc_id: str, text: str, digest_bits: int = 256) -> DataFrame:
    """Per row of ``docs``: doc_id, digest, keep_id, group_size and kept.

    Rows belong together when their texts are identical; null counts as empty.
    The row with the largest id stays, and of rows that repeat that id one.  A
    group whose ids are all null keeps one row and has a null ``keep_id``.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), _digest(content, digest_bits).alias("digest"), content.alias("content"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")
    winners = _combine(
        rows, [salt], F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
        again=[F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")],
    )
    winners = stored(winners.drop("content"), "exact-winners")
    # Ids repeated within a group are counted, not gathered, and unfolded at the end.
    members = rows.groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("times"))
    shared = winners.groupBy("digest").count().where("count > 1").select("digest")
    if shared.isEmpty():
        joined = members.join(winners, "digest")
    else:  # digests that stand for several texts: their rows are joined by the texts themselves
        clear = members.join(shared, "digest", "left_anti").join(winners, "digest")
        mixed = rows.join(shared, "digest", "left_semi")
        by_text = mixed.groupBy("digest", "content").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        mixed = mixed.groupBy("doc_id", "digest", "content").agg(F.count(F.lit(1)).alias("times"))
        joined = clear.unionByName(mixed.join(by_text, ["digest", "content"]).drop("content"))
    first = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return joined.select(
        "doc_id", "digest", "keep_id", "group_size", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("times"))).alias("copy"), first.alias("first"),
    ).select("doc_id", "digest", "keep_id", "group_size", (F.col("first") & (F.col("copy") == 1)).alias("kept"))


def drop_copies(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``docs`` with one whole row for each different text, that with the largest id."""
    names = [free_name([], f"c{i}") for i in range(len(docs.columns))]
    renamed = docs.toDF(*names)
    lower = [c.lower() for c in docs.columns]
    key, body = names[lower.index(doc_id.lower())], names[lower.index(text.lower())]
    rest = F.struct(F.col(body).isNull().alias("missing"), *[F.col(c) for c in names if c != body])
    content = F.coalesce(F.col(body), F.lit(""))
    rows = renamed.select(_digest(content, 256).alias("digest"), content.alias("content"), rest.alias("rest"), F.struct(key).alias("order"))
    salt = F.pmod(F.xxhash64("order"), F.lit(SALTS)).alias("salt")
    winner = [F.max_by("rest", "order").alias("rest"), F.max("order").alias("order")]
    best = _combine(rows, [salt], *winner, again=winner)
    text_again = F.when(~F.col("rest.missing"), F.col("content"))
    return best.select(*[(text_again if n == body else F.col(f"rest.{n}")).alias(c) for n, c in zip(names, docs.columns, strict=True)])
