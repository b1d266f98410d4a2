"""Phrases whose words occur together far more often than each part would by chance.

Phrases are counted one length after another: a phrase can only be frequent if
the two phrases that it becomes without its last or first word are.  The frequent
phrases of all lengths then form one stream of counts.  Sorted by their first words
it is merged with the phrases' beginnings, and sorted by their last words with
their endings, which gives each phrase the counts of both parts of every cut, and
the most frequent longer phrase around it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.common import stored

UNKNOWN = "und"
"""The group of texts without one."""
BLOCK_BYTES = 16_000_000
"""Text counted at a time; a longer text is parted where no phrase goes on."""
FILTER_BITS = 26
"""Frequent phrases are looked up in a bit map of 2 ** 26 bits, 8 MB whatever the corpus; it may pass others too."""

_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one group each, joined; full stops part the pieces that phrases lie in."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for group, text in zip(*batch.columns, strict=True):
            data, start = (text.as_py() or "").encode("utf-8", "replace").translate(_FOLD), 0
            while start < len(data):
                end = data.find(b".", start + BLOCK_BYTES) + 1 or len(data)
                waiting.setdefault(group.as_py(), []).append(data[start:end])
                size += end - start
                start = end
                if size > BLOCK_BYTES:
                    yield from ((name, b".".join(parts)) for name, parts in waiting.items())
                    waiting, size = {}, 0
    yield from ((name, b".".join(parts)) for name, parts in waiting.items())


def _hash(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) if len(words) else np.zeros(0, np.uint64)


def _slots(group: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """The places of phrases in the bit map, from the hashes of their group and words."""
    return functools.reduce(lambda h, word: (h ^ word) * _MIX, words, group) >> np.uint64(64 - FILTER_BITS)


def _phrases(group: str, data: bytes, size: int, frequent: np.ndarray | None) -> tuple[pa.Array, np.ndarray]:
    """The distinct phrases of ``size`` words and their counts, without those that ``frequent`` rules out."""
    split = pc.ascii_split_whitespace(pa.array([b". " + data.replace(b".", b" . ") + b" ." * size], pa.string()))
    words = split.flatten().dictionary_encode()
    ids, distinct = words.indices.to_numpy().astype(np.int64), words.dictionary
    stops = np.cumsum(ids == 0)  # the first word is a full stop
    at = np.flatnonzero((stops[size - 1 :] == stops[: len(ids) - size + 1]) & (ids[: len(ids) - size + 1] != 0))
    if frequent is not None:
        hashes = _hash(distinct)[ids]
        shorter = len(ids) - size + 2
        slot = _slots(_hash(pa.array([group])), [hashes[i : i + shorter] for i in range(size - 1)])
        hit = (frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        at = at[hit[at] & hit[at + 1]]
    which = ids[at]
    for i in range(1, size):
        which = pd.factorize(which * len(distinct) + ids[at + i])[0]
    counts = np.bincount(which)
    first = np.zeros(len(counts), np.int64)
    first[which[::-1]] = at[::-1]
    seen = np.flatnonzero(counts)
    columns = [distinct.take(pa.array(ids[first[seen] + i])) for i in range(size)]
    return pc.binary_join_element_wise(*columns, " "), counts[seen]


def _count(docs: DataFrame, size: int, frequent: np.ndarray | None) -> DataFrame:
    """(group, phrase, n) of the phrases of ``size`` words; with words, also all words as the empty phrase."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, data in _blocks(batches):
            phrases, counts = _phrases(group, data, size, shared.value)
            if size == 1:
                phrases, counts = pa.concat_arrays([phrases, pa.array([""])]), np.append(counts, counts.sum())
            columns = [pa.array([group]).take(pa.array(np.zeros(len(counts), np.int64))), phrases, pa.array(counts.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["group", "phrase", "n"])

    found = docs.mapInArrow(run, "group string, phrase string, n bigint")
    return found.groupBy("group", "phrase").agg(F.sum("n").alias("n"))


def _bit_map(phrases: DataFrame, size: int) -> np.ndarray:
    """Which slots the given phrases of ``size`` words have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _hash(pc.split_pattern(batch.column(1), " ").flatten()).reshape(-1, size)
            slot = _slots(_hash(batch.column(0)), list(words.T))
            bits = np.left_shift(1, (slot & np.uint64(7)).astype(np.int32)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array((slot >> np.uint64(3)).astype(np.int32)), pa.array(bits)], ["byte", "bits"])

    found = phrases.select("group", "phrase").mapInArrow(run, "byte int, bits int").groupBy("byte").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(2 ** (FILTER_BITS - 3), np.uint8)
    table[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return table


def frequent_phrases(docs: DataFrame, group: str, text: str, least: int, longest: int) -> DataFrame:
    """(group, words, phrase, n) of all phrases of up to ``longest`` words with n >= ``least``.

    The empty phrase, of 0 words, stands for every word of its group.
    """
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit(UNKNOWN)).alias("group"), F.col(text).alias("text"))
    counts, frequent = [], None
    for size in range(1, longest + 1):
        found = stored(_count(texts, size, frequent).where(F.col("n") >= least), "frequent-phrases")
        words = F.when(F.col("phrase") == "", 0).otherwise(size).alias("words")
        counts.append(found.select("group", words, "phrase", "n"))
        if size < longest:
            frequent = _bit_map(found.where("phrase != ''"), size)
            if not frequent.any():
                break
    return functools.reduce(DataFrame.union, counts)


def collocations(docs: DataFrame, group: str, text: str, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every group: (group, rank, phrase, count, left_count, right_count, words, score).

    Texts are read with A-Z in lower case, as pieces parted by ``.,;:!?`` and line
    breaks and words parted by spaces and tabs.  A phrase has 2 to ``longest`` words
    and occurs ``least`` times or more.  Its score is 1000 times its count divided
    by the count to expect if both parts of a cut were independent, rounded down,
    at the cut where that is lowest (the first one of equals).  A phrase that only
    occurs inside a longer one is left out.  Order: score, count, phrase.  Null
    texts count as empty, null groups as ``und``; rows may repeat, and other
    columns don't matter.
    """
    counts = frequent_phrases(docs, group, text, least, longest)
    long = counts.where("words > 1")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = long.select("group", "phrase", "words", F.col("n").alias("count"), cut).select(
        "*",
        F.expr("substring_index(phrase, ' ', cut)").alias("left"),
        F.expr("substring_index(phrase, ' ', cut - words)").alias("right"),
    )
    # Both sides of each join are streams sorted by the same words, merged in step.
    left, right = (counts.select("group", F.col("phrase").alias(part), F.col("n").alias(f"{part}_count")).hint("merge") for part in ("left", "right"))
    parts = cuts.join(left, ["group", "left"]).join(right, ["group", "right"])
    every = counts.where("phrase = ''").select("group", F.col("n").alias("all_words"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("count", "left_count", "right_count", "all_words")}
    score = F.expr("div(1000 * observed, expected)")
    scored = (
        parts.join(every, "group")
        .withColumns({"observed": exact["count"] * exact["all_words"], "expected": exact["left_count"] * exact["right_count"]})
        .groupBy("group", "phrase", "count", "all_words")
        .agg(F.min(F.struct(score.alias("score"), "cut", "left_count", "right_count")).alias("lowest"))
    )
    # A longer phrase is as frequent as one inside it only if all lengths between are.
    inner = F.expr("explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))")
    swallowed = counts.where("words > 2").select("group", inner.alias("phrase"), F.col("n").alias("count")).distinct().hint("merge")
    order = Window.partitionBy("group").orderBy(F.desc("lowest.score"), F.desc("count"), "phrase")
    free = scored.join(swallowed, ["group", "phrase", "count"], "left_anti")
    return free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "group", "rank", "phrase", "count", "lowest.left_count", "lowest.right_count", F.col("all_words").alias("words"), "lowest.score"
    )
