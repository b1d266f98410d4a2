"""Encoding and decoding texts through a table of distinct words.

Tokenizers that drop white space encode every word by itself.  Texts are therefore
read in blocks, each a list of its different words and the places where they stand.
The words of all blocks meet in buckets by hash, where each is encoded once.  Their
ids go back to the places they came from, and are joined there to the vocabulary's
pieces.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm import encoding
from podium.llm.encoding import encode_words

BLOCK_BYTES = 24_000_000
"""Text read into one block; a longer text is a block of its own."""
BUCKET_BYTES = 4_000_000
"""Text for which there is one bucket of words, so that buckets grow in number, not in size."""


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed as planes of equal bytes, which repeat more than whole numbers do."""
    return zstandard.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(digest, ids, words per text, places, distinct words) of successive texts."""

    def block():
        split = [text.split() for text in texts]
        words = [w for of_text in split for w in of_text]
        places, distinct = pd.factorize(np.array(words, object)) if words else (np.zeros(0, np.int64), np.zeros(0, object))
        name = xxhash.xxh64()
        for text in texts:
            name.update(len(text).to_bytes(8, "little") + text)
        name.update(repr(ids).encode())
        return name.intdigest() - 2**63, pa.array(ids, kind), np.array([len(x) for x in split], np.int64), places, distinct

    ids, texts, size, kind = [], [], 0, None
    for batch in batches:
        kind = batch.column(0).type
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            data = (text.as_py() or "").encode("utf-8", "replace")
            if texts and size + len(data) > BLOCK_BYTES:
                yield block()
                ids, texts, size = [], [], 0
            ids.append(doc_id.as_py())
            texts.append(data)
            size += len(data)
    if texts:
        yield block()


def _buckets(words: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of every word."""
    return (pd.util.hash_array(words, categorize=False) % np.uint64(buckets)).astype(np.int32) if len(words) else np.zeros(0, np.int32)


def _words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct words of every block, parted by spaces, in a row for each bucket."""
    for name, _, _, _, distinct in _blocks(batches):
        bucket = _buckets(distinct, buckets)
        order = np.argsort(bucket, kind="stable")
        found, starts = np.unique(bucket[order], return_index=True)
        texts = [b" ".join(distinct[part]).decode() for part in np.split(order, starts[1:])][: len(found)]
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), name)), pa.array(texts, pa.string())], ["bucket", "block", "words"])


def _places(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The documents of every block and where its distinct words stand in them."""
    for name, ids, lengths, places, distinct in _blocks(batches):
        columns = [pa.array([name]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)]
        columns += [pa.array([x], pa.binary()) for x in map(_pack, (lengths, places, _buckets(distinct, buckets)))]
        yield pa.RecordBatch.from_arrays(columns, ["block", "ids", "lengths", "places", "buckets"])


def encode_distinct(words: DataFrame, tokenizer: str) -> DataFrame:
    """(block, bucket, counts, ids) for the rows of :func:`_words`: token ids of each word in turn, and how many it has.

    A word is encoded once, however many blocks contain it.
    """
    shared = encoding.share(words.sparkSession, tokenizer)

    def run(table: pa.Table) -> pa.Table:
        split = [text.split(" ") for text in table.column("words").to_pylist()]
        known = pa.array([w for part in split for w in part], pa.string()).dictionary_encode()
        ids = pa.array(encode_words(shared.value, known.dictionary.to_pylist()), pa.list_(pa.int32())).take(known.indices)
        counts = pc.list_value_length(ids).to_numpy()
        starts = np.cumsum([0, *map(len, split)])
        parts = list(zip(starts[:-1], starts[1:], strict=True))
        packed = [[_pack(counts[a:b]) for a, b in parts], [_pack(ids.slice(a, b - a).flatten().to_numpy()) for a, b in parts]]
        columns = [table.column("block"), table.column("bucket"), *(pa.array(x, pa.binary()) for x in packed)]
        return pa.Table.from_arrays(columns, ["block", "bucket", "counts", "ids"])

    return words.groupBy("bucket").applyInArrow(run, "block bigint, bucket int, counts binary, ids binary")


def _vocabulary(tokenizer: str) -> tuple[pa.Array, pa.Array]:
    """Every id in decimal and its piece, both in the order of ids."""
    spec = json.loads(Path(tokenizer).read_text())
    pieces = {i: piece for piece, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    ids = range(max(pieces) + 1)
    return pa.array(map(str, ids), pa.string()), pa.array(map(pieces.get, ids), pa.string())


def encode_and_decode(docs: DataFrame, doc_id: str, text: str, tokenizer: str, finish: Callable[[str, str], tuple], schema: str) -> DataFrame:
    """``finish(ids, decoded)`` of every whole text: its token ids and their pieces, each parted by spaces.

    ``tokenizer`` must drop white space and have no decoder of its own, so that
    decoding joins pieces with spaces.  ``schema`` names what ``finish`` returns;
    the document id comes first.  A null text counts as empty.  ``docs`` is read
    more than once and must then give the same rows in the same order, as a stored
    table does; otherwise the job fails.
    """
    read = docs.select(doc_id, text)
    kind = read.schema[0].dataType.simpleString()
    buckets = 1 + (docs.agg(F.sum(F.octet_length(text).cast("bigint"))).first()[0] or 0) // BUCKET_BYTES
    words = read.mapInArrow(lambda batches: _words(batches, buckets), "bucket int, block bigint, words string")
    places = read.mapInArrow(
        lambda batches: _places(batches, buckets), f"block bigint, ids array<{kind}>, lengths binary, places binary, buckets binary"
    )
    # As large as the tokenizer file, whatever the texts.
    vocabulary = docs.sparkSession.sparkContext.broadcast(_vocabulary(tokenizer))

    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        parts = {row["bucket"]: row for row in right.to_pylist()}  # equal blocks have equal rows
        counts, ids = (np.concatenate([np.zeros(0, np.int32), *(_unpack(parts[b][c]) for b in sorted(parts))]) for c in ("counts", "ids"))
        offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
        joined = [pc.binary_join(pa.ListArray.from_arrays(offsets, v.take(pa.array(ids))), " ") for v in vocabulary.value]
        rows = []
        for block in left.to_pylist():
            order = np.argsort(_unpack(block["buckets"]), kind="stable")
            if len(order) != len(counts):
                raise ValueError("the documents changed while they were read; store them first")
            back = np.empty(len(order), np.int64)
            back[order] = np.arange(len(order))
            id_texts, piece_texts = (texts.take(pa.array(back)).to_pylist() for texts in joined)
            at, start = _unpack(block["places"]).tolist(), 0
            for row, length in zip(block["ids"], _unpack(block["lengths"]).tolist(), strict=True):
                mine = at[start : start + length]
                start += length
                # A word of unusual white space alone has no tokens.
                rows.append((row, *finish(*(" ".join(filter(None, map(texts.__getitem__, mine))) for texts in (id_texts, piece_texts)))))
        first, *others = zip(*rows, strict=True)
        return pa.Table.from_arrays([pa.array(first, left.schema.field("ids").type.value_type), *map(pa.array, others)], names=names)

    names = [doc_id, *(part.split()[0] for part in schema.split(","))]
    back = encode_distinct(words, tokenizer)
    return places.groupBy("block").cogroup(back.groupBy("block")).applyInArrow(run, f"`{doc_id}` {kind}, {schema}")
