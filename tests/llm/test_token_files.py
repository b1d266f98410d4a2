"""Token files: what is read back equals what the tokenizers library gives."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm import queries, token_files


@pytest.fixture(scope="module")
def byte_level(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.json")


def _ids(library, text, end_id=0):
    return [*library.encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize("name, end_id", [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 70_000)])
def test_ids_survive(odd_docs, tokenizers_dir, tmp_path, name, end_id):
    path, folder = os.path.join(tokenizers_dir, name), f"file:{tmp_path}/ids"
    library = Tokenizer.from_file(path)
    token_files.write(odd_docs.repartition(4), "doc_id", "text", path, folder, end_id)
    rows = token_files.read(token_files.index(odd_docs.sparkSession, folder), folder).collect()
    found = sorted((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    wanted = [(r.doc_id, _ids(library, r.text, end_id)) for r in odd_docs.collect()]
    assert sorted((str(i), ids) for _, i, ids in found) == sorted((str(i), ids) for i, ids in wanted)
    assert [i if i is not None else -1 for _, i, _ in found] == sorted(i if i is not None else -1 for i, _ in wanted)
    lengths = [len(ids) for _, _, ids in found]
    assert [start for start, _, _ in found] == [sum(lengths[:i]) for i in range(len(lengths))]


def test_no_texts(no_docs, byte_level, tmp_path):
    folder = f"{tmp_path}/ids"
    token_files.write(no_docs, "doc_id", "text", byte_level, folder)
    assert token_files.read(token_files.index(no_docs.sparkSession, folder), folder).collect() == []


def test_one_document_is_read_alone(spark, odd_dir, byte_level, tmp_path):
    docs, folder = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")), f"{tmp_path}/ids"
    token_files.write(docs, "doc_id", "text", byte_level, folder)
    index = token_files.index(spark, folder)
    [row] = index.orderBy(F.desc("doc_id")).limit(1).collect()
    [read] = token_files.read(index.where(F.col("doc_id") == row.doc_id), folder).collect()
    text = docs.where(F.col("doc_id") == row.doc_id).first().text
    assert np.frombuffer(read.ids, "<u4").tolist() == _ids(Tokenizer.from_file(byte_level), text)
    # The shared dictionary makes up for the little that a short document repeats.
    used = index.agg(F.sum("bytes"), F.sum("n_tokens"), F.min("width")).first()
    assert used[0] < 0.9 * used[1] * used[2]
    [damaged] = [p for p in (tmp_path / "ids").iterdir() if p.name.startswith("dictionary-")]
    assert damaged.stat().st_size > 1000
    damaged.write_bytes(b"damaged on purpose for this test")
    with pytest.raises(Exception, match="is damaged"):
        token_files.read(index, folder).collect()


def test_stored_documents(spark, odd_dir, byte_level):
    library, start, wanted = Tokenizer.from_file(byte_level), 0, []
    for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).orderBy("doc_id").collect():
        ids = np.array(_ids(library, r.text), "<u4")
        wanted.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.document_token_files(spark, odd_dir).collect())) == wanted
