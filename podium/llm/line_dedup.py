"""Lines that nearly repeat an earlier line of any document.

An exact set-similarity join over the lines' word sets.  Words are ordered from
rare to frequent; two sets that are similar enough must share a word within a
short prefix of this order.  Lines meet by their prefix words, and the words'
positions, the sets' sizes and a bit map of each set rule out most pairs before
the sets themselves are compared.  Up to there words are known by a hash, which
only decides what is compared: similar lines are told by the words themselves.
Lines of the same characters, apart from case, are equal by a cryptographic digest.

A line needs only one similar line before it.  When the prefix words are first
brought together, each line is given one earlier line that may be similar; most
lines have none and go no further.  If the words show that these two are not
similar, the line looks for another one by a semi join, which ends at the first.
So no step returns more rows than lines have prefix words, however many variants
of a line there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.common import stored

SIMILARITY = (4, 5)
"""Least Jaccard similarity, as a fraction."""
LEAST_NEAR_WORDS = -(-SIMILARITY[0] // (SIMILARITY[1] - SIMILARITY[0]))
"""Different words from which a line can be similar to one with other words; a shorter one is similar only to its equals."""
TABLE_BITS = 24
"""Word frequencies are kept for this many bits of a word's hash: a table of 16 MB, whatever the corpus."""
WORD_BITS = 38
"""Bits of a word's hash by which it is known."""
RANK_BITS = 6
"""Bits for the magnitude of a word's frequency."""
PIECE_BYTES = 2**17
"""Text hashed at a time, so little that it stays in a processor's cache; a longer text is read whole."""
COUNT_BITS = 20
"""Word frequencies are added up in blocks of this many bits."""

ENTRY = np.dtype([("word", "<i4"), ("signature", "<i8"), ("size", "<i4"), ("place", "<i4"), ("map1", "<i8"), ("map2", "<i8"), ("moment", "<i8")])
"""What is known of a line under each of its prefix words; ``moment`` is that of the first document with the line."""
ENTRIES_SENT = 2**19
"""Entries that a task gathers before it deals them out by word."""
LINES_PER_BUCKET = 2**14
"""Lines for which there is one more bucket of words, so that buckets stay small in any corpus."""

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, bytes]]:
    """Rows and their lower-cased texts, each ended by a form feed, in pieces."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(column):
        data = (text.as_py() or "").encode("utf-8", "replace").replace(b"\x0c", b" ").lower() + b"\x0c"
        if parts and size + len(data) > PIECE_BYTES:
            yield np.array(rows), b"".join(parts)
            rows, parts, size = [], [], 0
        rows.append(row)
        parts.append(data)
        size += len(data)
    if parts:
        yield np.array(rows), b"".join(parts)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 ** 64; kept for the next piece."""
    if len(_POWERS.get(base, ())) < n:
        powers = np.full(n, base, np.uint64)
        powers[:1] = 1
        _POWERS[base] = np.cumprod(powers)
    return _POWERS[base][:n]


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word."""
    chars = np.frombuffer(data, np.uint8)
    edge = np.diff(np.concatenate([[True], _SPACE[chars], [True]]).view(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    size = max(PIECE_BYTES + 1, 1 << len(data).bit_length())
    # Letters weighted by powers of a base; dividing by the first one's power makes the sum free of its place.
    total = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars + np.uint64(1)) * _powers(_BASE, size)[: len(chars)], out=total[1:])
    return _mix((total[ends] - total[starts]) * _powers(pow(_BASE, -1, 2**64), size)[starts]), starts


def _frequencies(lines: DataFrame) -> np.ndarray:
    """The magnitude of how many lines have words with each hash: 1 for one, 2 for two or three, and so on."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                slots, counts = np.frombuffer(data, np.uint32).reshape(2, -1)
                sums.setdefault(block, np.zeros(2**COUNT_BITS, np.int64))[slots] += counts
        for block, counts in sums.items():
            magnitudes = np.frexp(counts.astype(np.float64))[1].astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([magnitudes.tobytes()], pa.binary())], ["block", "counts"])

    found = lines.where("block IS NOT NULL").select("block", "counts").repartition("block").mapInArrow(add, "block int, counts binary").toArrow()
    table = np.zeros((2 ** (TABLE_BITS - COUNT_BITS), 2**COUNT_BITS), np.uint8)
    for block, data in zip(found.column("block").to_pylist(), found.column("counts").to_pylist(), strict=True):
        table[block] = np.frombuffer(data, np.uint8)
    return table.ravel()


class _Lines:
    """The word sets of some lines, as one array of words sorted by line and rarity.

    A word is known by ``WORD_BITS`` bits of its hash and sorted by the magnitude
    of its frequency, if that is given, then by these bits.
    """

    def __init__(self, data: bytes, frequency: np.ndarray | None = None):
        hashes, starts = _hash_words(data)
        chars = np.frombuffer(data, np.uint8)
        breaks = np.flatnonzero((chars == 10) | (chars == 12))
        line = np.searchsorted(breaks, starts).astype(np.uint64)
        word = hashes >> np.uint64(64 - WORD_BITS)
        if frequency is not None:
            word |= frequency[hashes >> np.uint64(64 - TABLE_BITS)].astype(np.uint64) << np.uint64(WORD_BITS)
        if len(breaks) < 2 ** (64 - WORD_BITS - RANK_BITS):
            line_word = np.sort((line << np.uint64(WORD_BITS + RANK_BITS)) | word)  # far faster here than np.unique
            line_word = line_word[np.append(True, line_word[1:] != line_word[:-1])[: len(line_word)]]
            line, word = line_word >> np.uint64(WORD_BITS + RANK_BITS), line_word & np.uint64(2 ** (WORD_BITS + RANK_BITS) - 1)
        else:
            order = np.lexsort((word, line))
            line, word = line[order], word[order]
            first = np.append(True, (line[1:] != line[:-1]) | (word[1:] != word[:-1]))
            line, word = line[first], word[first]
        line = line.astype(np.int64)
        self.words, self.repeats = word & np.uint64(2**WORD_BITS - 1), (word >> np.uint64(WORD_BITS)) > 1
        self.starts = np.flatnonzero(np.diff(line, prepend=-1))
        self.sizes = np.diff(np.append(self.starts, len(line)))
        self.start, self.end = np.append(0, breaks + 1)[line[self.starts]], breaks[line[self.starts]]
        ends = np.flatnonzero(chars[breaks] == 12)  # the last line of each text
        self.text = np.searchsorted(ends, line[self.starts])
        self.number = line[self.starts] - np.append(0, ends + 1)[self.text]
        sums = np.add.reduceat(_mix(self.words + np.uint64(1)), self.starts) if len(self.starts) else np.zeros(0, np.uint64)
        self.signature = _mix(sums).view(np.int64)


def _read_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, text_hash, line, signature, digest) of every line with a word, a stored table.

    Its rows with a ``block`` instead hold, in ``counts``, in how many of a task's
    lines words occur.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash bigint, line int, signature bigint, digest binary, block int, counts binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, types = np.zeros(2**TABLE_BITS, np.uint32), None
        for batch in batches:
            types = [batch.column(0).type, pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]
            made = []
            for rows, data in _pieces(batch.column(2)):
                lines = _Lines(data)
                np.add.at(counts, (lines.words >> np.uint64(WORD_BITS - TABLE_BITS)).astype(np.int64), np.uint32(1))
                n, at = len(lines.starts), pa.array(rows[lines.text])
                digests = [blake2b(data[a:b], digest_size=16).digest() for a, b in zip(lines.start.tolist(), lines.end.tolist(), strict=True)]
                columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(lines.number.astype(np.int32)), pa.array(lines.signature)]
                made.append([*columns, pa.array(digests, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())])
            if made:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(parts) for parts in zip(*made, strict=True)], names=names)
        for block, part in enumerate(counts.reshape(-1, 2**COUNT_BITS)):
            slots = np.flatnonzero(part)
            if len(slots):
                packed = np.stack([slots.astype(np.uint32), part[slots]]).tobytes()
                yield pa.RecordBatch.from_arrays([*(pa.nulls(1, t) for t in types[:5]), pa.array([block], pa.int32()), pa.array([packed], pa.binary())], names=names)

    names = [column.split()[0] for column in schema.split(", ")]
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text)
    return stored(keyed.mapInArrow(run, schema), "lines")


def _moment(docs: DataFrame, doc_id: str) -> Column:
    """A number that never falls as ids rise; different ids may share one."""
    kind, column = docs.schema[doc_id].dataType, F.col(doc_id)
    if isinstance(kind, T.IntegralType):
        moment = column.cast("bigint")
    elif isinstance(kind, T.StringType):
        moment = F.conv(F.rpad(F.hex(F.substring(column.cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("bigint")
    else:
        moment = F.lit(0).cast("bigint")
    return F.coalesce(moment, F.lit(-(2**63)))


def _pack(entries: np.ndarray) -> bytes:
    """The entries' first bytes, then their second ones and so on: most are zero in small numbers, which compresses well."""
    return entries.view(np.uint8).reshape(-1, ENTRY.itemsize).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(ENTRY.itemsize, -1).T).view(ENTRY).ravel()


def _with_partner(entries: np.ndarray) -> pa.Table:
    """The entries that may belong to a line similar to another one with the same word, each line once a word.

    ``partner`` is the signature of such a line that may come first, null if there
    is none, and ``apart`` the number of bits in which the two lines' maps differ.
    """
    under, over = SIMILARITY
    group = (entries["word"].astype(np.int64) << 32) | entries["size"]
    order = np.lexsort((entries["moment"], entries["signature"], group))
    group, signature = group[order], entries["signature"][order]
    first = np.append(True, (group[1:] != group[:-1]) | (signature[1:] != signature[:-1]))[: len(order)]
    entries = entries[order[first]]
    columns = {name: np.ascontiguousarray(entries[name]) for name in ENTRY.names}
    word, signature, size, place, map1, map2, moment = columns.values()
    size, map1, map2, n = size.astype(np.int64), map1.view(np.uint64), map2.view(np.uint64), len(entries)
    met, later, partner, apart = np.zeros(n, bool), np.zeros(n, bool), np.zeros(n, np.int64), np.zeros(n, np.int32)
    # Each entry looks at its neighbours in order of size, ever further away, until one is close and no later, or too large or small.
    for way in (-1, 1):
        looking, step = np.flatnonzero(~later), way
        while len(looking):
            looking = looking[(looking + step >= 0) & (looking + step < n)]
            other = looking + step
            sized = (word[looking] == word[other]) & (size[looking] * over >= size[other] * under) & (size[other] * over >= size[looking] * under)
            looking, other = looking[sized], other[sized]
            both = size[looking] + size[other]
            overlap = -(-both * under // (under + over))
            differing = np.bitwise_count(map1[looking] ^ map1[other]).astype(np.int32) + np.bitwise_count(map2[looking] ^ map2[other])
            near = np.flatnonzero(differing <= both - 2 * overlap)
            a, b = looking[near], other[near]
            reachable = np.minimum(place[a], place[b]) + np.minimum(size[a] - place[a], size[b] - place[b])
            near = near[(signature[a] != signature[b]) & (reachable >= overlap[near])]
            for a, b in ((looking[near], other[near]), (other[near], looking[near])):
                met[a] = True
                before = moment[b] <= moment[a]
                later[a[before]], partner[a[before]], apart[a[before]] = True, signature[b[before]], differing[near[before]]
            looking, step = looking[~later[looking]], step + way
    found = {name: column[met] for name, column in columns.items()}
    return pa.table(found | {"partner": pa.array(partner[met], mask=~later[met]), "apart": apart[met]})


def _index(docs: DataFrame, doc_id: str, text: str, frequency, buckets: int) -> DataFrame:
    """The entries of every line that may be similar to another one, a stored table.

    All entries are dealt out by word once, packed; those without a possible
    partner, which are most, go no further.
    """
    under, over = SIMILARITY

    def deal(parts: list[np.ndarray]) -> pa.RecordBatch:
        entries = np.concatenate(parts)
        bucket = entries["word"] % buckets
        order = np.argsort(bucket, kind="stable")
        found, starts = np.unique(bucket[order], return_index=True)
        packed = [_pack(part) for part in np.split(entries[order], starts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(packed, pa.binary())], ["bucket", "entries"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}  # a line repeated in this task is sent again only from an earlier document
        parts, gathered = [], 0
        for batch in batches:
            moments = batch.column(1).to_numpy()
            for rows, data in _pieces(batch.column(0)):
                lines = _Lines(data, frequency.value)
                if not len(lines.starts):
                    continue
                new, moment = np.zeros(len(lines.starts), bool), moments[rows[lines.text]]
                long = np.flatnonzero(lines.sizes >= LEAST_NEAR_WORDS)
                for i, signature, at in zip(long.tolist(), lines.signature[long].tolist(), moment[long].tolist(), strict=True):
                    if at < known.get(signature, at + 1):
                        known[signature] = at
                        new[i] = True
                line = np.repeat(np.arange(len(lines.starts)), lines.sizes)
                place = np.arange(len(line)) - lines.starts[line]
                prefix = lines.sizes + (-lines.sizes * under // over) + 1  # size - ceil(similarity * size) + 1
                # Each word flips a bit of one of its line's two maps.
                bit, half = np.uint64(1) << (lines.words & np.uint64(63)), (lines.words >> np.uint64(6)) & np.uint64(1)
                maps = [np.bitwise_xor.reduceat(x, lines.starts).view(np.int64) for x in (bit * half, bit * (np.uint64(1) - half))]
                at = np.flatnonzero((place < prefix[line]) & lines.repeats & new[line])
                of = line[at]
                entries = np.empty(len(at), ENTRY)
                words = (lines.words[at] >> np.uint64(WORD_BITS - 31)).astype(np.int32)
                for name, column in zip(ENTRY.names, [words, lines.signature[of], lines.sizes[of], place[at], maps[0][of], maps[1][of], moment[of]], strict=True):
                    entries[name] = column
                parts.append(entries)
                gathered += len(entries)
                if gathered >= ENTRIES_SENT:
                    yield deal(parts)
                    parts, gathered = [], 0
        if gathered:
            yield deal(parts)

    def meet(table: pa.Table) -> pa.Table:
        return _with_partner(np.concatenate([_unpack(data) for data in table.column("entries").to_pylist()]))

    dealt = docs.select(text, _moment(docs, doc_id).alias("moment")).mapInArrow(run, "bucket int, entries binary")
    schema = "word int, signature bigint, size int, place int, map1 bigint, map2 bigint, moment bigint, partner bigint, apart int"
    return stored(dealt.groupBy("bucket").applyInArrow(meet, schema), "line-words")


def _place() -> Column:
    """What orders lines."""
    return F.struct("doc_id", "text_hash", "line")


def _fetch_words(docs: DataFrame, doc_id: str, text: str, lines: DataFrame) -> DataFrame:
    """(signature, digest, first, words) of every different line in ``lines``."""
    firsts = lines.groupBy("signature", "digest").agg(F.min(_place()).alias("first"))
    of_doc, of_line = F.xxhash64("first.doc_id", "first.text_hash"), F.xxhash64("first.doc_id", "first.text_hash", "first.line")
    firsts = stored(firsts.withColumns({"doc_key": of_doc, "key": of_line}), "first-lines")
    own = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    own = _may_match(own.withColumn("doc_key", F.xxhash64("doc_id", "text_hash")), "doc_key", firsts, "hit").where("hit")
    parted = own.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    found = _may_match(parted.withColumn("key", F.xxhash64("doc_id", "text_hash", "line")), "key", firsts, "hit").where("hit").drop("hit", "key")
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash")) & (F.col("line") == F.col("first.line"))
    lower = F.translate("content", ascii_uppercase, ascii_lowercase)
    words = F.array_distinct(F.array_remove(F.split(lower, "[\\x09-\\x0D ]+"), ""))
    return found.join(firsts, same).select("signature", "digest", "first", words.alias("words")).dropDuplicates(["signature", "digest"])


def _follows_similar() -> Column:
    """Whether line ``b`` is similar to line ``a`` and first occurs before it."""
    under, over = SIMILARITY
    common = F.size(F.array_intersect("a.words", "b.words"))
    return (F.col("b.first") < F.col("a.first")) & (common * (under + over) >= (F.size("a.words") + F.size("b.words")) * under)


def _search(lines: DataFrame, others: DataFrame) -> DataFrame:
    """(signature, digest) of the lines that share a key with a similar line before them."""
    under, over = SIMILARITY
    size_a, size_b = F.col("a.size"), F.col("b.size")
    both = size_a + size_b
    overlap = F.ceil(both * under / F.lit(float(under + over)) - 1e-9)
    reachable = F.least("a.place", "b.place") + F.least(size_a - F.col("a.place"), size_b - F.col("b.place"))
    first, second = (F.bit_count(F.col(f"a.{m}").bitwiseXOR(F.col(f"b.{m}"))) for m in ("map1", "map2"))
    close = (reachable >= overlap) & (first + second <= both - 2 * overlap)
    met = (F.col("a.key") == F.col("b.key")) & close & _follows_similar()
    return lines.alias("a").join(others.alias("b"), met, "left_semi").select("signature", "digest")


def _later_lines(texts: DataFrame, keyed: DataFrame) -> DataFrame:
    """(signature, digest) of the lines in ``texts`` that first occur after a different line similar to them."""
    others = F.array_compact(F.array("partner", F.when(~F.col("head"), F.col("signature"))))
    pairs = texts.withColumn("other", F.explode(others)).alias("a").join(texts.where("head").alias("b"), F.col("a.other") == F.col("b.signature"))
    settled = stored(pairs.where(_follows_similar()).select("a.signature", "a.digest").distinct(), "settled-lines")
    unsettled = texts.where("partner IS NOT NULL OR NOT head").join(settled, ["signature", "digest"], "left_anti")
    # The first line with a signature has nothing to find by words that gave it no partner.
    looking = stored(keyed.join(unsettled, "signature").where("later OR NOT head"), "unsettled-lines")
    others = keyed.join(looking.select("key").distinct(), "key", "left_semi").join(texts, "signature")
    return settled.union(_search(looking, others)).distinct()


def _may_match(rows: DataFrame, key: str, others: DataFrame, into: str) -> DataFrame:
    """Append boolean ``into``, which is false only where no row of ``others`` has the same 64-bit ``key``.

    Compares with a bit map of fixed size, so that rows without a match need not be
    shuffled to find that out.
    """
    part, bit = (F.expr(x) for x in (f"shiftrightunsigned({key}, {70 - TABLE_BITS})", f"shiftleft(1L, cast(shiftrightunsigned({key}, {64 - TABLE_BITS}) & 63 as int))"))
    bits = others.select(part.alias("_part"), bit.alias("_bit")).groupBy("_part").agg(F.bit_or("_bit").alias("_bits"))
    keyed = rows.withColumns({"_at": part, "_bit": bit})
    met = keyed.join(F.broadcast(bits), F.col("_at") == F.col("_part"), "left")
    return met.withColumn(into, F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False))).drop("_part", "_bits", "_at", "_bit")


def _repeated(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Every line, and (signature, digest, first, later) of those that repeat: where a line first occurs and whether that is after a similar one."""
    table = _read_lines(docs, doc_id, text)
    frequency = docs.sparkSession.sparkContext.broadcast(_frequencies(table))
    lines = table.where("block IS NULL")
    index = _index(docs, doc_id, text, frequency, 1 + table.count() // LINES_PER_BUCKET)
    frequent = lines.groupBy("signature").count().where("count > 1")
    groups = _may_match(lines, "signature", frequent, "hit").where("hit").groupBy("signature")
    groups = groups.agg(F.min(_place()).alias("first"), F.min("digest").alias("digest"), F.max("digest").alias("other"), F.count(F.lit(1)).alias("n"))
    groups = stored(groups.where("n > 1"), "line-groups")
    # Lines of equal words in another order or spacing share a signature; so may, by chance, different ones.
    nothing = (F.lit(0).cast(index.schema[c].dataType).alias(c) for c in ("size", "place", "map1", "map2"))
    mixed = groups.where("digest != other").select(F.col("signature").alias("key"), "signature", *nothing, F.lit(True))
    keyed = index.select(F.col("word").cast("bigint").alias("key"), "signature", "size", "place", "map1", "map2", F.col("partner").isNotNull().alias("later")).union(mixed)
    met = _may_match(lines, "signature", keyed, "hit").where("hit").join(keyed.select("signature").distinct(), "signature", "left_semi")
    texts = _fetch_words(docs, doc_id, text, met)
    # The head is the first line with its signature.
    heads = groups.where("digest != other").select("signature", F.col("first").alias("head"))
    partners = index.groupBy("signature").agg(F.min_by("partner", F.when(F.col("partner").isNotNull(), F.col("apart"))).alias("partner"))
    texts = texts.join(heads, "signature", "left").withColumn("head", F.coalesce(F.col("head") == F.col("first"), F.lit(True)))
    texts = stored(texts.join(partners, "signature", "left"), "line-texts")
    later = _later_lines(texts, keyed).withColumn("later", F.lit(True))
    found = texts.select("signature", "digest", "first").join(later, ["signature", "digest"], "left")
    alike = groups.where("digest = other").select("signature", "digest", "first", F.lit(False).alias("later"))
    marked = found.withColumn("later", F.coalesce("later", F.lit(False))).union(alike)
    return lines, stored(marked.groupBy("signature", "digest").agg(F.min("first").alias("first"), F.bool_or("later").alias("later")), "repeated-lines")


def _removed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(of_id, of_text, removed, key) of every document that loses lines, a stored table."""
    lines, marked = _repeated(docs, doc_id, text)
    judged = _may_match(lines, "signature", marked, "hit").where("hit").join(marked, ["signature", "digest"])
    gone = judged.where(F.col("later") | (_place() != F.col("first")))
    per_text = gone.groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_text")).agg(F.array_sort(F.collect_set("line")).alias("removed"))
    return stored(per_text.withColumn("key", F.xxhash64("of_id", "of_text")), "removed-lines")


def remove_repeated_lines(docs: DataFrame, doc_id: str, text: str, into: str = "removed_lines") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text`` and their numbers, from 0, in ``into``.

    A line goes when a line before it, by document id and line number, has a word
    set of at least the least similarity; it goes even if that line itself goes.
    Words are parted by ASCII white space, letters A-Z lower-cased.  Lines
    without a word stay.  Null texts stay null, null ids come first, and rows that
    share id and text count as one document.  A column already named ``into`` is
    replaced.
    """
    docs = docs.drop(into)
    removed = _removed(docs, doc_id, text)
    lower, names = [c.lower() for c in docs.columns], [f"c{i}" for i in range(len(docs.columns))]
    at = lower.index(text.lower())
    own_id, own_text = F.col(names[lower.index(doc_id.lower())]), F.xxhash64(names[at])
    keyed = _may_match(docs.toDF(*names).withColumn("key", F.xxhash64(own_id, own_text)), "key", removed, "hit").drop("key")
    nothing = F.array().cast("array<int>")
    match = own_id.eqNullSafe(F.col("of_id")) & (own_text == F.col("of_text"))
    joined = keyed.where("hit").join(removed, match, "left").select(*names, F.coalesce("removed", nothing).alias("removed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for i, numbers in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if numbers:
                    out = set(numbers)
                    texts[i] = "\n".join(line for n, line in enumerate(texts[i].split("\n")) if n not in out)
            columns = list(batch.columns)
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    shortened = joined.mapInArrow(run, joined.schema)
    return shortened.union(keyed.where("NOT hit").select(*names, nothing)).toDF(*docs.columns, into)
