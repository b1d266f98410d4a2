"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

A document's fingerprint takes the majority of every bit over the hashes of its
word shingles.  To find all fingerprints within ``max_distance`` bits of each
other, the bit positions are divided into parts, correlated bits together, and
every part gets a threshold of its own such that two close fingerprints must
agree to within the threshold in at least one part.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.common import free_name, stored
from podium.llm.components import components

BITS = 64
SEED = 42
PARTS = (2, 3, 4)
"""Numbers of parts among which the cheapest is chosen."""
SLICE = 1_000_000
"""Shingles whose bits are counted at a time."""


def _fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SLICE):
        pairs = zip(starts[at : at + SLICE].tolist(), ends[at : at + SLICE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in pairs], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str, shingle: int = 3, into: str = "fingerprint") -> DataFrame:
    """Append bigint ``into``, replacing a column of that name.

    Letters A-Z are lower-cased and words are parted by ASCII white space; a text
    of fewer words than a shingle is one shingle, and one without words has
    fingerprint 0, like a null.
    """
    docs = docs.drop(into)
    at = [c.lower() for c in docs.columns].index(text.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([_fingerprint(t.as_py(), shingle) for t in batch.column(at)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.LongType())]))


@dataclass
class Plan:
    """Bit positions of each part and how many differing bits are searched in it (-1: not searched)."""

    parts: list[list[int]]
    thresholds: list[int]


def bit_statistics(distinct: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each two bits, how many have both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both, n = both + bits.T @ bits, n + len(values)
        index = np.arange(BITS * BITS + 1, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(index), pa.array(np.append(both.ravel(), n).astype(np.int64))], ["i", "n"])

    sums = distinct.select(column).mapInArrow(run, "i int, n bigint").groupBy("i").agg(F.sum("n")).toPandas()
    flat = np.zeros(BITS * BITS + 1, np.int64)
    flat[sums.iloc[:, 0]] = sums.iloc[:, 1]
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def plan_search(n: int, both: np.ndarray, max_distance: int) -> Plan:
    """Parts and thresholds with the fewest expected probes and candidates.

    By the generalised pigeonhole principle, thresholds that add up to
    ``max_distance`` - parts + 1 miss no pair.
    """
    share = both / max(n, 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    related = np.abs((share - np.outer(ones, ones)) / np.outer(spread, spread))
    differ = 2 * ones * (1 - ones)
    best = None
    for count in PARTS:
        parts = _group_bits(related, count)
        total = max_distance - count + 1
        # cost[i][t]: probes and expected candidates of part i with threshold t - 1.
        cost = np.array([[0.0, *_costs(n, differ[part], max_distance)] for part in parts])
        reach = {0: (0.0, [])}
        for row in cost:
            reach = {
                s: min((reach[s - t][0] + row[t], [*reach[s - t][1], t - 1]) for t in range(len(row)) if s - t in reach)
                for s in range(total + count + 1)
                if any(s - t in reach for t in range(len(row)))
            }
        price, thresholds = reach[total + count]
        if best is None or price < best[0]:
            best = price, Plan(parts, thresholds)
    return best[1]


def _group_bits(related: np.ndarray, count: int) -> list[list[int]]:
    """Parts of near equal size, each grown from a free bit by adding the bits most related to it."""
    free, parts = set(range(BITS)), []
    for i in range(count):
        part = [min(free)]
        free.remove(part[0])
        while len(part) < BITS * (i + 1) // count - BITS * i // count:
            nearest = max(sorted(free), key=lambda b: related[b, part].sum())
            part.append(nearest)
            free.remove(nearest)
        parts.append(sorted(part))
    return parts


def _costs(n: int, differ: np.ndarray, max_distance: int) -> list[float]:
    """For thresholds from 0: rows looked up by all fingerprints plus candidates expected to be met."""
    chance = np.zeros(max_distance + 1)
    chance[0] = 1.0
    for p in differ:
        chance = chance * (1 - p) + np.concatenate([[0.0], chance[:-1]]) * p
    balls = np.cumsum([np.prod([(len(differ) - j) / (j + 1) for j in range(t)]) for t in range(max_distance + 1)])
    return [n * balls[t] + n * n * float(chance[: t + 1].sum()) for t in range(max_distance + 1)]


def close_pairs(distinct: DataFrame, column: str, max_distance: int) -> DataFrame:
    """(a, b) for all pairs of different fingerprints at most ``max_distance`` bits apart; a pair may repeat."""
    plan = plan_search(*bit_statistics(distinct, column), max_distance)
    found = []
    for part, threshold in zip(plan.parts, plan.thresholds, strict=True):
        if threshold < 0:
            continue
        mask = _signed(sum(1 << b for b in part))
        home = distinct.select(F.col(column).alias("a"), F.col(column).bitwiseAND(F.lit(mask)).alias("key"))
        flips = [
            _signed(sum(1 << b for b in bits)) for size in range(threshold + 1) for bits in itertools.combinations(part, size)
        ]
        away = distinct.select(F.col(column).alias("b"), F.col(column).bitwiseAND(F.lit(mask)).alias("own"))
        if threshold:
            away = away.withColumn("flip", F.explode(F.array(*map(F.lit, flips)))).withColumn("own", F.col("own").bitwiseXOR(F.col("flip")))
        near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
        found.append(home.join(away, (F.col("key") == F.col("own")) & (F.col("a") < F.col("b")) & near).select("a", "b"))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def link(docs: DataFrame, doc_id: str, fingerprint: str, max_distance: int = 3) -> DataFrame:
    """(fingerprint, component) for every fingerprint of ``docs``, a stored table.

    Fingerprints are linked at up to ``max_distance`` differing bits, directly or
    through others; a component is named by its smallest document id, null if
    all its ids are null.
    """
    value = F.col(fingerprint)
    distinct = stored(docs.groupBy(value.alias("value")).agg(F.min(doc_id).alias("least")), "fingerprints")
    grouped = components(close_pairs(distinct, "value", max_distance), "a", "b")
    joined = distinct.join(grouped, distinct["value"] == grouped["node"], "left")
    joined = joined.select("value", "least", F.coalesce("component", "value").alias("root"))
    roots = joined.groupBy("root").agg(F.min("least").alias("component"))
    return joined.join(roots, "root").select(F.col("value").alias(fingerprint), "component")


def drop_near_copies(docs: DataFrame, doc_id: str, text: str, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``docs`` without those whose group holds a smaller document id.

    Groups are those of :func:`link`.  Among different texts with the same
    smallest id, or with none, one stays; rows that share both id and text count
    as one document and stay or go together.
    """
    key, mark = free_name(docs.columns, "text_hash"), free_name(docs.columns, "fingerprint")
    keyed = docs.withColumn(key, F.xxhash64(F.col(text)))
    prints = stored(fingerprints(keyed.select(doc_id, key, text), text, shingle, mark).drop(text), "document-fingerprints")
    linked = prints.join(link(prints, doc_id, mark, max_distance), mark)
    order = F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), F.col(key).alias("hash"))
    members = linked.select(F.coalesce("component", mark).alias("group"), F.col("component").isNull().alias("unnamed"), order.alias("row"))
    first = members.groupBy("group", "unnamed").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    lost = members.join(first, ["group", "unnamed"]).where("row <> first").select("row.id", "row.hash").distinct()
    return keyed.join(lost, keyed[doc_id].eqNullSafe(lost["id"]) & (keyed[key] == lost["hash"]), "left_anti").drop(key)
