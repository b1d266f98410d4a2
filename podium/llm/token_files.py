"""Token ids in binary files, each document compressed on its own.

A folder of token files holds

* ``ids-<part>-<unique>.bin``: the documents' zstandard frames, one after another,
  in ascending order of document ids from file to file,
* ``dictionary-<sha256>``: the dictionary that all frames share, without which
  short documents would hardly shrink; empty if there was too little to learn from,
* ``index``: a Parquet table with a row for each document: its id, file, offset and
  bytes there, number of ids, ids before it in the file, and the dictionary's hash.

A frame holds the ids as little-endian numbers of 16 or 32 bits, whichever the
index names.  A reader needs only a document's row and that part of its file.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm import encoding
from podium.llm.common import stored

SAMPLE_TEXTS = 2000
"""Texts that the dictionary is learned from; it affects only the files' size."""
SAMPLE_BYTES = 8_000
"""Texts up to this long can be in the sample, as a dictionary helps short documents."""
DICTIONARY_BYTES = 64_000
"""Size of the dictionary."""


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all tasks share, and the folder's path there."""
    if urlsplit(folder).scheme in ("", "file"):
        return fs.LocalFileSystem(), urlsplit(folder).path
    return fs.FileSystem.from_uri(folder)


def _width(tokenizer: str, end_id: int) -> int:
    """Bytes for each id."""
    return 2 if max(encoding.largest_id(tokenizer), end_id) < 2**16 else 4


def learn_dictionary(docs: DataFrame, doc_id: str, text: str, tokenizer: str, width: int) -> bytes:
    """A compression dictionary from the serialized ids of ``SAMPLE_TEXTS`` texts, chosen by hash."""
    hashed = docs.select(F.xxhash64(doc_id, text).alias("hash"), F.col(text).alias("t"))
    short = hashed.where(F.octet_length("t").between(1, SAMPLE_BYTES))
    # The hashes are found first, so that no task sends texts that aren't used.
    last = short.select("hash").orderBy("hash").limit(SAMPLE_TEXTS).agg(F.max("hash")).first()[0]
    sample = short.where(F.col("hash") <= last).limit(SAMPLE_TEXTS).collect() if last is not None else []
    state = encoding.read(tokenizer)
    ids = [encoding.encode(state, r.t).astype(f"<u{width}").tobytes() for r in sample]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, ids)) // 8), ids).as_bytes()
    except zstandard.ZstdError:  # too few or too small samples
        return b""


def write(docs: DataFrame, doc_id: str, text: str, tokenizer: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of every whole text, then ``end_id``, to a new ``folder`` that executors share.

    Null texts count as empty.  Null ids come first; rows that share an id all
    stay.  A repeated task writes files of its own, and the index names only those
    of the task that Spark accepted.
    """
    spark, width = docs.sparkSession, _width(tokenizer, end_id)
    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    learned = learn_dictionary(docs, doc_id, text, tokenizer, width)
    name = hashlib.sha256(learned).hexdigest()
    files, path = _open(folder)
    files.create_dir(path)
    with files.open_output_stream(f"{path}/dictionary-{name}") as out:
        out.write(learned)
    shared = encoding.share(spark, tokenizer)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(learned) if learned else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
        for batch in batches:
            ids = [np.append(encoding.encode(shared.value, t.as_py() or ""), end_id).astype(f"<u{width}") for t in batch.column(1)]
            frames = pa.array([compressor.compress(x.tobytes()) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, ids), pa.int64()), frames], ["doc_id", "n_tokens", "frame"])

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        file, offset, before = f"ids-{part:06}-{uuid.uuid4().hex}.bin", 0, 0
        store, place = _open(folder)
        with store.open_output_stream(f"{place}/{file}") as out:
            for batch in batches:
                n_tokens = batch.column(1).to_numpy()
                lengths = pc.binary_length(batch.column(2)).to_numpy().astype(np.int64)
                for frame in batch.column(2):
                    out.write(frame.as_buffer())
                same = [pa.array([x]).take(pa.array(np.zeros(len(lengths), int))) for x in (part, file, name, width)]
                offsets, starts = offset + np.cumsum(lengths) - lengths, before + np.cumsum(n_tokens) - n_tokens
                columns = [batch.column(0), *same, *map(pa.array, (offsets, lengths, starts)), batch.column(1)]
                yield pa.RecordBatch.from_arrays(columns, INDEX)
                offset, before = offset + int(lengths.sum()), before + int(n_tokens.sum())

    frames = stored(docs.select(doc_id, text).mapInArrow(compress, f"doc_id {kind}, n_tokens bigint, frame binary"), "token-frames")
    # The frame itself only orders rows that share an id, and parts them if they are many.
    order = ["doc_id", F.xxhash64("frame")]
    ordered = frames.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"doc_id {kind}, part bigint, file string, dictionary string, width bigint, offset bigint, bytes bigint, before bigint, n_tokens bigint"
    ordered.mapInArrow(save, schema).write.parquet(f"{folder}/index")


INDEX = ["doc_id", "part", "file", "dictionary", "width", "offset", "bytes", "before", "n_tokens"]


def index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a folder, with ``start``: how many ids all documents before a document have."""
    rows = spark.read.parquet(f"{folder}/index")
    # One row for each file, as many as the write had tasks.
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("part", F.coalesce(earlier, F.lit(0)).alias("files_before"))
    return rows.join(F.broadcast(starts), "part").withColumn("start", F.col("files_before") + F.col("before")).drop("files_before")


def read(documents: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, ids) of some rows of :func:`index`; ``ids`` are little-endian numbers of 32 bits.

    Only the named parts of the files are read.  A dictionary that doesn't match its hash is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = _open(folder)

        @lru_cache(1)
        def opened(file: str) -> pa.NativeFile:
            return store.open_input_file(f"{place}/{file}")

        @lru_cache(4)
        def decompressor(name: str) -> zstandard.ZstdDecompressor:
            with store.open_input_file(f"{place}/dictionary-{name}") as source:
                learned = source.read()
            if hashlib.sha256(learned).hexdigest() != name:
                raise ValueError(f"the dictionary {name} is damaged")
            return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(learned) if learned else None)

        for batch in batches:
            ids = []
            for file, name, width, offset, size in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
                frame = opened(file).read_at(size, offset)
                ids.append(np.frombuffer(decompressor(name).decompress(frame), f"<u{width}").astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "start", "file", "dictionary", "width", "offset", "bytes").mapInArrow(run, f"doc_id {kind}, start bigint, ids binary")
