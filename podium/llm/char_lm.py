"""Character n-gram language models with Kneser-Ney smoothing.

Counting, smoothing and scoring all run as Spark jobs over whole texts.
:func:`fit` counts every character window of every text per group (a language),
derives the continuation counts of the lower orders, and gives each n-gram of
each group a 62-bit key of its own.  The model is two sorted tables with a row
for every different n-gram and context.  Executors fetch their files from the
shared folder, and every worker holds them as arrays; the driver never reads them.

Probabilities are interpolated: an n-gram's discounted relative frequency plus
its context's left-over weight times the probability of the shorter n-gram.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import stored

ORDER = 5
PIECE_CHARS = 2_000_000
"""Characters held in arrays at a time; longer texts are read in pieces that overlap by a context."""

_PRIME = 2**31 - 1
_STEPS = 1_103_515_245, 1_299_709_873
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CONTEXT = ORDER - 1
_GRAM = [f"c{i}" for i in range(ORDER)]


def alphabet(letters_only: bool) -> np.ndarray:
    """What each code point is read as: itself with all digits alike, or lower-case letters with a space for all else."""
    table = np.arange(0x110000, dtype=np.uint32)
    if letters_only:
        for i in range(0x110000):
            c = chr(i)
            if unicodedata.category(c)[0] in "LM":
                low = c.lower()
                table[i] = ord(low) if len(low) == 1 else i
            else:
                table[i] = 32
        table[0] = 0
    else:
        table[[9, 10, 11, 12, 13]] = 32
        table[48:58] = 48
    return table


def _context_before(text: str, at: int, reads: np.ndarray) -> str:
    """The characters that come before ``at`` once each run of white space is a single space."""
    size = 16 * _CONTEXT
    while True:
        tail = text[max(at - size, 0) : at]
        spaces = reads[np.frombuffer(tail.encode("utf-32-le", "replace"), np.uint32)] == 32
        kept = np.flatnonzero(~spaces | ~np.append(False, spaces)[: len(spaces)])[-_CONTEXT:]
        if len(kept) == _CONTEXT or size >= at:
            return "".join(tail[i] for i in kept).rjust(_CONTEXT, "\0")
        size *= 4


def _pieces(texts: list[str], reads: np.ndarray) -> Iterator[list[tuple[int, str, str]]]:
    """Groups of (row, context, characters) with about ``PIECE_CHARS`` characters each."""
    group, size = [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text), PIECE_CHARS):
            body = text[at : at + PIECE_CHARS]
            if group and size + len(body) > PIECE_CHARS:
                yield group
                group, size = [], 0
            group.append((row, _context_before(text, at, reads), body))
            size += len(body)
    if group:
        yield group


def _windows(group: list[tuple[int, str, str]], reads: np.ndarray):
    """The distinct character windows of some texts, and for every character its row and window."""
    joined = "".join(context + body for _, context, body in group)
    chars = reads[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    lengths = np.array([len(body) + _CONTEXT for _, _, body in group])
    starts = np.cumsum(lengths) - lengths
    rows = np.repeat(np.array([row for row, _, _ in group], np.int32), lengths)
    counted = np.ones(len(chars), bool)
    for i in range(_CONTEXT):
        counted[starts + i] = False
    kept = np.ones(len(chars), bool)
    kept[1:] = (chars[1:] != 32) | (chars[:-1] != 32) | ~counted[1:]
    chars, rows, counted = chars[kept], rows[kept], counted[kept]
    key = chars[: len(chars) - _CONTEXT].astype(np.uint64)
    for i in range(1, ORDER):
        key = key * _MIX + chars[i : len(chars) - _CONTEXT + i]
    ends = np.flatnonzero(counted[_CONTEXT:])
    which, distinct = pd.factorize(key[ends])
    first = np.empty(len(distinct), np.int64)
    first[which[::-1]] = ends[::-1]
    grams = np.stack([chars[first + i] for i in range(ORDER)], axis=1).astype(np.int64)
    return grams, which, rows[_CONTEXT:][ends]


def _count(batches: Iterator[pa.RecordBatch], reads: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        frame = pd.DataFrame({"g": batch.column(0).to_pylist(), "t": batch.column(1).to_pylist()})
        for name, texts in frame.groupby("g")["t"]:
            for group in _pieces(texts.tolist(), reads):
                grams, which, _ = _windows(group, reads)
                columns = [pa.array([name] * len(grams), pa.string())]
                columns += [pa.array(grams[:, i].astype(np.int32)) for i in range(ORDER)]
                columns.append(pa.array(np.bincount(which, minlength=len(grams)).astype(np.int64)))
                yield pa.RecordBatch.from_arrays(columns, names=["g", *_GRAM, "n"])


def _key(group, kind: int, chars):
    """The key of an n-gram, two 31-bit hashes in one number; works alike on Spark columns and on arrays.

    ``group`` is the group's number, and ``kind`` the n-gram's length, or that plus
    ``ORDER`` for its context.
    """
    high = low = group * 31 + kind
    for c in chars:
        high, low = ((key * step + c + 1) % _PRIME for key, step in zip((high, low), _STEPS))
    return high * 2**31 + low


@functools.lru_cache(maxsize=2)
def _load(files: tuple[str, ...]) -> list[np.ndarray]:
    """The columns of a sorted table whose files were sent to this machine; kept for the next task, for one model."""
    parts = [pq.ParquetFile(SparkFiles.get(f)) for f in files]
    ends = np.cumsum([p.metadata.num_rows for p in parts])
    columns = []
    for i, field in enumerate(parts[0].schema_arrow):
        column = np.empty(ends[-1], field.type.to_pandas_dtype())
        for part, end in zip(parts, ends, strict=True):
            column[end - part.metadata.num_rows : end] = part.read([field.name]).column(0).to_numpy()
        columns.append(column)
    return columns


@dataclass
class Model:
    """Where the keys of n-grams and of contexts lie, with their discounted counts and weights; small, for use in tasks."""

    shared_reads: Broadcast[np.ndarray]
    groups: dict[str, int]
    vocabulary: int
    gram_files: tuple[str, ...]
    context_files: tuple[str, ...]

    reads = property(lambda self: self.shared_reads.value)
    gram_keys = property(lambda self: _load(self.gram_files)[0])
    gram_counts = property(lambda self: _load(self.gram_files)[1])
    context_keys = property(lambda self: _load(self.context_files)[0])
    context_totals = property(lambda self: _load(self.context_files)[1])
    context_weights = property(lambda self: _load(self.context_files)[2])

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)

    def log_probabilities(self, group: str, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """ln P(last character | the ones before it) of every distinct window; see :func:`_levels`."""
        code, p = self.groups[group], np.array([1.0 / self.vocabulary])
        for size, (grams, shorter) in enumerate(levels, 1):
            p = p[shorter]
            at, known = self._find(self.context_keys, _key(code, ORDER + size, list(grams.T[:-1])) + np.zeros(len(grams), np.int64))
            total = np.where(known, self.context_totals[at] if len(self.context_keys) else 1.0, 1.0)
            weight = np.where(known, self.context_weights[at] if len(self.context_keys) else 1.0, 1.0)
            at, seen = self._find(self.gram_keys, _key(code, size, list(grams.T)))
            count = np.where(seen & known, self.gram_counts[at] if len(self.gram_keys) else 0.0, 0.0)
            p = np.minimum(count / total, 1.0) + weight * p
        return np.log(np.minimum(p, 1.0))


def _levels(grams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each order from 1, its distinct n-grams and where each one's shorter n-gram stands."""
    levels = []
    for size in range(ORDER, 0, -1):
        shorter = grams[:, 1:]
        if size == 1:
            levels.append((grams, np.zeros(len(grams), np.int64)))
            break
        key = np.zeros(len(grams), np.uint64)
        for column in shorter.T:
            key = key * _MIX + column.astype(np.uint64)
        which, distinct = pd.factorize(key)
        first = np.empty(len(distinct), np.int64)
        first[which[::-1]] = np.arange(len(grams))[::-1]
        levels.append((grams, which))
        grams = shorter[first]
    return levels[::-1]


def _discounts(n: list[int], modified: bool) -> list[float]:
    """Amounts taken off counts of 0, 1, 2 and 3 or more, estimated from how many n-grams have counts of 1 to 4."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
    if not modified or not all(n):
        return [0.0, y, y, y]
    return np.clip([0.0] + [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)], 0.0, [0.0, 0.95, 1.95, 2.95]).tolist()


def _send(table: DataFrame, name: str) -> tuple[str, ...]:
    """Sort a table by key into files that every executor fetches by itself, and name these in order."""
    files = sorted(stored(table.orderBy("key"), name).inputFiles())
    for file in files:
        table.sparkSession.sparkContext.addFile(file)
    return tuple(file.rsplit("/", 1)[1] for file in files)


def fit(texts: DataFrame, group: str, text: str, *, letters_only: bool, modified: bool) -> Model:
    """A model of every group from all texts; rows with a null in either column teach nothing.

    ``letters_only`` reads texts as lower-case letters parted by single spaces;
    ``modified`` takes separate discounts for counts of one, two and more.
    An empty table gives a model without groups.
    """
    known = texts.select(F.col(group).cast("string").alias("g"), F.col(text).alias("t")).where("g IS NOT NULL AND t IS NOT NULL")
    schema = "g string, " + ", ".join(f"{c} int" for c in _GRAM) + ", n bigint"
    reads = alphabet(letters_only)
    shared = texts.sparkSession.sparkContext.broadcast(reads)
    windows = known.mapInArrow(lambda batches: _count(batches, shared.value), schema)
    counted = stored(windows.groupBy("g", *_GRAM).agg(F.sum("n").alias("n")), "character-windows")
    codes = {g: i for i, g in enumerate(sorted(r["g"] for r in counted.select("g").distinct().collect()))}
    numbers = F.create_map(*[F.lit(x) for pair in codes.items() for x in pair]) if codes else F.create_map(F.lit(""), F.lit(0))
    code = numbers[F.col("g")].cast("bigint")
    levels, grams = [], counted.select(code.alias("code"), *_GRAM, "n")
    for size in range(ORDER, 0, -1):
        chars = _GRAM[ORDER - size :]
        levels.append(grams.select(
            "code", F.lit(size).alias("size"), "n",
            _key(F.col("code"), size, [F.col(c).cast("bigint") for c in chars]).alias("key"),
            _key(F.col("code"), ORDER + size, [F.col(c).cast("bigint") for c in chars[:-1]]).alias("context"),
        ))
        # A shorter n-gram counts how many different characters come before it.
        grams = grams.groupBy("code", *chars[1:]).agg(F.count(F.lit(1)).alias("n"))
    found = stored(functools.reduce(DataFrame.unionByName, levels), "n-grams")
    few = [F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)]
    sizes = found.groupBy("code", "size").agg(F.count(F.lit(1)).alias("kinds"), *few).collect()
    taken = [(r["code"], r["size"], _discounts([r[f"n{i}"] for i in range(1, 5)], modified)) for r in sizes]
    off = F.broadcast(texts.sparkSession.createDataFrame(taken, "code bigint, size int, off array<double>"))
    count = (F.col("n").cast("float") - F.col("off")[F.least("n", F.lit(3)).cast("int")]).cast("float")
    contexts = found.groupBy("code", "size", F.col("context").alias("key")).agg(F.sum("n").cast("float").alias("total"), F.count(F.lit(1)).alias("kinds"), *few[:2])
    left = F.col("n1") * F.col("off")[1] + F.col("n2") * F.col("off")[2] + (F.col("kinds") - F.col("n1") - F.col("n2")) * F.col("off")[3]
    return Model(
        shared, codes, 1 + sum(r["kinds"] for r in sizes if r["size"] == 1),
        _send(found.join(off, ["code", "size"]).select("key", count.alias("count")), "n-gram-counts"),
        _send(contexts.join(off, ["code", "size"]).select("key", "total", (left.cast("float") / F.col("total")).cast("float").alias("weight")), "context-weights"),
    )


def totals(model: Model, texts: list[str], groups: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """ln P of every text under each of ``groups``, and how many characters were scored."""
    sums, lengths = np.zeros((len(texts), len(groups))), np.zeros(len(texts), np.int64)
    for group in _pieces(texts, model.reads):
        grams, which, rows = _windows(group, model.reads)
        lengths += np.bincount(rows, minlength=len(texts))
        levels = _levels(grams)
        for j, name in enumerate(groups):
            sums[:, j] += np.bincount(rows, weights=model.log_probabilities(name, levels)[which], minlength=len(texts))
    return sums, lengths
