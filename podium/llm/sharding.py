"""Shards of near equal bytes, close together in their metadata.

A k-d tree over metadata columns: all rows are split at the weighted median of the
column they spread over most, then both halves likewise, until every part is one
shard.  Medians are found by summing bytes in ever narrower bins, for all parts of
a level at once; the finished tree is a single SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.common import stored

BINS = 1024
TIE_BITS = 21
COORDINATE = 2**31 - 1


@dataclass
class _Part:
    """A part of the tree with shards ``first`` to ``first + shards - 1``."""

    first: int
    shards: int
    total: int = 0
    key: str = ""
    low: int = 0
    high: int = 0
    below: int = 0
    cut: int | None = None
    halves: list[_Part] = field(default_factory=list)

    def value(self, of) -> Column:
        """``of(part)`` of the unsplit part each row falls in."""
        if not self.halves:
            return of(self)
        left, right = self.halves
        return F.when(F.col(self.key) < self.cut, left.value(of)).otherwise(right.value(of))

    def leaves(self) -> list[_Part]:
        return [leaf for half in self.halves for leaf in half.leaves()] if self.halves else [self]


def coordinates(rows: DataFrame, dimensions: list[str], tie: Column) -> list[Column]:
    """Every dimension on a scale of 31 bits, with bits of ``tie`` below to part equal values.

    Numbers keep their order and distances; other types are placed by a hash, so
    that equal values lie together.  Nulls come first.
    """
    numeric = [d for d in dimensions if isinstance(rows.schema[d].dataType, T.NumericType)]
    ranges = rows.agg(*[f(F.col(d).cast("double")) for d in numeric for f in (F.min, F.max)]).first() if numeric else []
    low_bits, columns = F.pmod(tie, F.lit(2**TIE_BITS)), []
    for d in dimensions:
        if d in numeric:
            low, high = (ranges[2 * numeric.index(d) + i] or 0.0 for i in (0, 1))
            place = ((F.col(d).cast("double") - low) / ((high - low) or 1.0) * COORDINATE).cast("bigint")
        else:
            place = F.pmod(F.crc32(F.col(d).cast("string").cast("binary")), F.lit(COORDINATE))
        columns.append(F.coalesce(place, F.lit(0)) * 2**TIE_BITS + low_bits)
    return columns


def kd_shards(rows: DataFrame, keys: list[str], size: str, shards: int) -> Column:
    """The shard, from 0, of every row of the stored table ``rows``, as an expression over ``keys``."""
    root = _Part(0, shards)
    widths = None
    while open_parts := [p for p in root.leaves() if p.shards > 1]:
        node = root.value(lambda part: F.lit(part.first))
        limits = [f(k).alias(f"{n}_{k}") for k in keys for n, f in (("low", F.min), ("high", F.max))]
        found = {r["part"]: r for r in rows.groupBy(node.alias("part")).agg(F.sum(size).alias("total"), *limits).collect()}
        for part in open_parts:
            if part.first not in found:  # no rows at all: any cut will do
                part.key, part.cut = keys[0], 0
                continue
            row = found[part.first]
            spread = {k: row[f"high_{k}"] - row[f"low_{k}"] for k in keys}
            widths = widths or {k: max(w, 1) for k, w in spread.items()}
            part.key = max(keys, key=lambda k: spread[k] / widths[k])
            part.low, part.high, part.total = row[f"low_{part.key}"], row[f"high_{part.key}"] + 1, int(row["total"])
        _find_medians(rows, size, root)
        for part in open_parts:
            left = part.shards // 2
            part.halves = [_Part(part.first, left), _Part(part.first + left, part.shards - left)]
    return root.value(lambda part: F.lit(part.first))


def _find_medians(rows: DataFrame, size: str, root: _Part) -> None:
    """Set the cut of every open part where the bytes before it are nearest to its left half's share."""
    while searched := [p for p in root.leaves() if p.shards > 1 and p.cut is None]:
        wanted = {p.first for p in searched}

        def bin_of(part: _Part) -> Column:
            if part.first not in wanted:
                return F.lit(-1).cast("bigint")
            step = -(-(part.high - part.low) // BINS)
            inside = F.col(part.key).between(part.low, part.high - 1)
            return F.when(inside, F.floor((F.col(part.key) - part.low) / F.lit(step)).cast("bigint")).otherwise(F.lit(-1).cast("bigint"))

        sums = rows.groupBy(root.value(lambda p: F.lit(p.first)).alias("part"), root.value(bin_of).alias("bin"))
        bins: dict[int, list] = {}
        for r in sums.agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")).where("bin >= 0").collect():
            bins.setdefault(r["part"], []).append((r["bin"], int(r["bytes"]), r["rows"]))
        for part in searched:
            goal, step = part.total * (part.shards // 2) / part.shards, -(-(part.high - part.low) // BINS)
            for place, amount, count in sorted(bins[part.first]):
                if part.below + amount >= goal:
                    break
                part.below += amount
            start = part.low + place * step
            if step == 1 or count == 1 or amount * 2000 < part.total / part.shards:
                part.cut = start if goal - part.below <= amount / 2 else start + step
            else:
                part.low, part.high = start, min(start + step, part.high)


def shard(docs: DataFrame, dimensions: list[str], size: str, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """``docs`` with int ``shard``: ``shards`` parts of near equal ``size``, or as many as ``target_bytes`` asks for.

    ``docs`` should be narrow, such as ids with their metadata; it is stored
    once.  Columns named ``shard`` or like ``kd_0`` are replaced.
    """
    keys = [f"kd_{i}" for i in range(len(dimensions))]
    docs = docs.drop("shard", *keys)
    tie = F.xxhash64(*docs.columns)
    rows = stored(docs.withColumns(dict(zip(keys, coordinates(docs, dimensions, tie), strict=True))), "kd-rows")
    if shards is None:
        shards = max(1, -(-int(rows.agg(F.sum(size)).first()[0] or 0) // target_bytes))
    return rows.withColumn("shard", kd_shards(rows, keys, size, shards).cast("int")).drop(*keys)
