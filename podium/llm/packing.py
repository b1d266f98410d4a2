"""Packing documents into training sequences of a fixed length.

Only the number of pieces of each length reaches the driver.  There, long pieces
are put in groups of equal count and rounded up to the longest of their group, so
that a few sizes remain; sequences are composed of these sizes, the fullest
composition first and as often as the counts allow.  The actual pieces then take
the places of their group, and short pieces fill the room that is left, each where
it fits best.  The result is a list of runs that Spark matches to the pieces.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm import encoding
from podium.llm.common import stored
from podium.llm.encoding import encode
from podium.llm.numbering import number_within

GROUPS = 500
"""Groups of equal count that long pieces are rounded up in."""
SMALL_SHARE = 4
"""Pieces of up to one part in this many of a sequence are short."""

PIECES = "row_id {}, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut(docs: DataFrame, doc_id: str, text: str, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Pieces of every text's ids with ``end_id`` after them: (row_id, piece, start, length, ids_crc32).

    A text longer than ``capacity`` is cut so that all pieces but the first are
    full.  A null text counts as empty.
    """
    shared = encoding.share(docs.sparkSession, tokenizer)
    kind = docs.select(doc_id).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encode(shared.value, text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = 0 if piece == 0 else end - capacity
                    rows.append((row, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            at, piece, start, length, crc = (np.array(c, np.int64) for c in zip(*rows, strict=True)) if rows else [np.zeros(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                names=["row_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(doc_id, text).mapInArrow(run, PIECES.format(kind))


def compose(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, pieces, first sequence, offset) that place ``counts[length]`` pieces of each length.

    A run of n pieces takes one place in each of n successive sequences.  The work
    depends on the number of different lengths, not on the number of pieces.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    used = {length: 0 for length in counts}
    room: dict[int, list[tuple[int, int]]] = {}  # free places -> runs of (first sequence, how many)
    sequences = 0

    def take(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((length, used[length], n, sequence, offset))
        used[length] += n

    long = [(n, counts[n]) for n in sorted(counts, reverse=True) if n > capacity // SMALL_SHARE and counts[n]]
    for pattern, times in _configurations(long, capacity):
        # Each place of the pattern holds a run of pieces from its group, longest first.
        places, cuts = [], {0, times}
        for stock in pattern:
            held, at = [], 0
            while at < times:
                length, left = stock[-1]
                n = min(left, times - at)
                held.append((at, length, n))
                at += n
                stock[-1] = (length, left - n)
                if left == n:
                    stock.pop()
                cuts.add(at)
            places.append(held)
        marks = sorted(cuts)
        at = [0] * len(places)
        for low, high in zip(marks, marks[1:], strict=False):
            offset = 0
            for i, held in enumerate(places):
                while held[at[i]][0] + held[at[i]][2] <= low:
                    at[i] += 1
                take(held[at[i]][1], high - low, sequences + low, offset)
                offset += held[at[i]][1]
            room.setdefault(capacity - offset, []).append((sequences + low, high - low))
        sequences += times

    free = sorted(room)
    for length in sorted((n for n in counts if n <= capacity // SMALL_SHARE), reverse=True):
        left = counts[length]
        while left:
            i = bisect.bisect_left(free, length)
            if i == len(free):
                n = -(-left // (capacity // length))
                room[capacity] = [(sequences, n)]
                free.append(capacity)
                sequences += n
            gap = free[i]
            first, n = room[gap].pop()
            if n > left:
                room[gap].append((first + left, n - left))
                n = left
            if not room[gap]:
                del room[gap]
                free.pop(i)
            take(length, n, first, capacity - gap)
            if gap > length:
                if gap - length not in room:
                    bisect.insort(free, gap - length)
                room.setdefault(gap - length, []).append((first, n))
            left -= n
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _configurations(long: list[tuple[int, int]], capacity: int) -> Iterator[tuple[list[list], int]]:
    """Compositions of a sequence from rounded lengths, and how many sequences have each."""
    total = sum(n for _, n in long)
    groups: list[list[tuple[int, int]]] = []
    sizes: list[int] = []
    share, filled = -(-total // GROUPS) if total else 1, 0
    for length, n in long:
        while n:
            if filled == 0:
                groups.append([])
                sizes.append(length)
            part = min(n, share - filled)
            groups[-1].append((length, part))
            n, filled = n - part, (filled + part) % share
    left = [sum(n for _, n in group) for group in groups]
    for group in groups:
        group.reverse()  # pieces are taken from the end, longest first
    for i in range(len(groups)):
        while left[i]:
            chosen = _fullest(i, sizes, left, capacity)
            times = min(left[j] // chosen.count(j) for j in set(chosen))
            for j in chosen:
                left[j] -= times
            yield [groups[j] for j in chosen], times


def _fullest(first: int, sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """The groups, starting with ``first``, whose sizes fill a sequence best."""
    spare = capacity - sizes[first]
    reached: dict[int, list[int]] = {0: []}
    for j in range(first, len(sizes)):
        for filled in sorted(reached, reverse=True):
            for k in range(1, left[j] - (j == first) + 1):
                if (to := filled + k * sizes[j]) > spare:
                    break
                reached.setdefault(to, reached[filled] + [j] * k)
        if spare in reached:
            break
    return [first, *reached[max(reached)]]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to a stored table of pieces with a ``length``.

    Lengths lie between 1 and ``capacity``.  Sequences are numbered from 0.
    """
    counts = {int(r["length"]): int(r["count"]) for r in pieces.groupBy("length").count().collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(compose(counts, capacity))
    spread = F.xxhash64("row_id", "piece", "start", "ids_crc32")
    ranked = number_within(pieces, "length", spread, "rank")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        order = runs[:, 0] * (1 << 44) + runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (batch.num_columns - 2, batch.num_columns - 1))
            at = np.searchsorted(order, length * (1 << 44) + rank, side="right") - 1
            placed = [pa.array(runs[at, 3] + rank - runs[at, 1]), pa.array(runs[at, 4])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *placed], [*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = [c for c in pieces.columns if c != "length"] + ["length"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(columns).schema)
    return ranked.select(*columns, "rank").mapInArrow(run, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, doc_id: str, text: str, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut every text into pieces and pack them: see :func:`cut` and :func:`pack`."""
    return pack(stored(cut(docs, doc_id, text, tokenizer, capacity, end_id), "pieces"), capacity)
