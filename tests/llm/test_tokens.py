"""Token ids, counts and packing against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from podium.llm import bpe, encoding, packing, token_counts
from podium.llm.common import stored


def _file(folder, name):
    return os.path.join(folder, name)


def test_byte_level_ids_match_the_library(tokenizers_dir):
    path = _file(tokenizers_dir, "byte_bpe_50k.json")
    library, state = Tokenizer.from_file(path), {"name": path, "file": open(path, "rb").read()}
    rng = random.Random(5)
    texts = [f"a{chr(c)}b {chr(c)}{chr(c)} 1{chr(c)}" for c in [*range(0x250), *range(0x2010, 0x2028)]]
    texts += ["".join(rng.choices("ab1 \n\t'sé., ", k=60)) for _ in range(500)] + ["", "<|endoftext|>x", "日本語 　", "a" * 6000]
    for text in texts:
        assert encoding.encode(state, text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text[:40])


@pytest.mark.parametrize("bucket_bytes", [bpe.BUCKET_BYTES, 200])
def test_words_encode_and_decode(odd_docs, tokenizers_dir, monkeypatch, bucket_bytes):
    monkeypatch.setattr(bpe, "BUCKET_BYTES", bucket_bytes)
    path = _file(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).coalesce(1)
    docs = stored(docs, "t")
    found = bpe.encode_and_decode(docs, "doc_id", "text", path, lambda ids, decoded: (ids, decoded), "ids string, decoded string")
    expected = {}
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        expected[r.doc_id] = (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))
    assert {r.doc_id: (r.ids, r.decoded) for r in found.collect()} == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts(odd_docs, no_docs, tokenizers_dir, tmp_path, name):
    path, cache = _file(tokenizers_dir, name), str(tmp_path / "cache")
    if name.endswith("json"):
        library = Tokenizer.from_file(path)
        expected = [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in odd_docs.collect()]
    else:
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        expected = [len(library.encode(r.text or "")) for r in odd_docs.collect()]
    for _ in range(2):  # the second time from the cache
        found = token_counts.count_tokens(odd_docs, "text", path, cache)
        assert sorted(r.n_tokens for r in found.collect()) == sorted(expected)
    stored_texts = odd_docs.sparkSession.read.parquet(cache).count()
    assert stored_texts == len({r.text or "" for r in odd_docs.collect()})
    assert token_counts.count_tokens(no_docs, "text", path, cache).count() == 0


def test_packing(odd_docs, no_docs, tokenizers_dir):
    path = _file(tokenizers_dir, "byte_bpe_50k.json")
    library, capacity = Tokenizer.from_file(path), 64
    rows = packing.pack_documents(odd_docs, "doc_id", "text", path, capacity).collect()
    expected = []
    for r in odd_docs.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % capacity or capacity
        ends = range(first, len(ids) + 1, capacity)
        expected += [(str(r.doc_id), i, max(e - capacity, 0) if i else 0, zlib.crc32(ids[max(e - capacity, 0) if i else 0 : e].tobytes())) for i, e in enumerate(ends)]
    assert sorted((str(r.row_id), r.piece, r.start, r.ids_crc32) for r in rows) == sorted(expected)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert packing.pack_documents(no_docs, "doc_id", "text", path, capacity).count() == 0


def test_sequences_are_nearly_full():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 2049, 50_000)
    runs = packing.compose({int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True), strict=True)}, 2048)
    assert (runs[:, 3] + runs[:, 2]).max() <= 1.01 * lengths.sum() / 2048
