"""Encoding texts in tasks with a tokenizer file that the driver reads once.

Tasks receive the file's contents and build the tokenizer on first use; it then
stays with the worker process, on the broadcast value, for later tasks.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
from pyspark.core.broadcast import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level BPE of this kind parts words; both libraries read it alike within ``UNUSUAL``'s complement."""
UNUSUAL = re.compile(r"[^\x00-ɏ‐-‧]|\S{5000}|\s{5000}")
"""Texts left to the slower library: rare characters, which its tables may class otherwise, and endless words."""
REMEMBERED_WORDS = 1_500_000
"""Distinct words whose counts a worker process keeps before it starts anew; bounds memory, not results."""


def digest(path: str) -> str:
    """Tells versions of a tokenizer apart: the SHA-256 of its file."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def read(path: str) -> dict:
    """The tokenizer file's contents, for the functions below."""
    return {"name": os.path.basename(path), "file": Path(path).read_bytes()}


def share(spark: SparkSession, path: str) -> Broadcast[dict]:
    """The tokenizer file's contents, for the functions below to use in tasks."""
    return spark.sparkContext.broadcast(read(path))


def largest_id(path: str) -> int:
    """The largest id that a file of the tokenizers library can give."""
    spec = json.loads(Path(path).read_text())
    return max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])


def _tokenizer(state: dict) -> Tokenizer:
    if "tokenizer" not in state:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already run side by side
        made = Tokenizer.from_str(state["file"].decode())
        made.no_truncation()
        made.no_padding()
        state["tokenizer"] = made
    return state["tokenizer"]


def _byte_letters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write bytes as."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranked(state: dict) -> tiktoken.Encoding | None:
    """The same byte-level vocabulary as merge ranks, or None if the file is of another kind."""
    if "ranked" not in state:
        spec, made = json.loads(state["file"]), None
        parts = spec["pre_tokenizer"] or {}
        model = spec["model"]
        if parts.get("type") == "ByteLevel" and parts["use_regex"] and not parts["add_prefix_space"] and not spec["normalizer"] and not model["end_of_word_suffix"]:
            special = {t["id"] for t in spec["added_tokens"]}
            letters = _byte_letters()
            ranks = {bytes(letters[c] for c in piece): i for piece, i in model["vocab"].items() if i not in special}
            merged = [ranks[bytes(letters[c] for c in "".join(pair if isinstance(pair, list) else pair.split(" ")))] for pair in model["merges"]]
            if merged == sorted(merged):
                made = tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        state["ranked"] = made
        state["special"] = [t["content"] for t in spec["added_tokens"]]
    return state["ranked"]


def encode(state: dict, text: str) -> np.ndarray:
    """The ids the tokenizers library gives a text, without added special tokens."""
    ranked = _ranked(state)
    if ranked and not UNUSUAL.search(text) and not any(s in text for s in state["special"]):
        return np.array(ranked.encode_ordinary(text), np.uint32)
    return np.array(_tokenizer(state).encode(text, add_special_tokens=False).ids, np.uint32)


def _drops_space(state: dict) -> bool:
    """Whether the tokenizer leaves out white space, so that words are encoded each on its own."""
    if "drops_space" not in state:
        spec = json.loads(state["file"])
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        split = steps[0] if steps else {}
        state["drops_space"] = split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"] and r"[^\s" in split["pattern"].get("Regex", "")
    return state["drops_space"]


def encode_words(state: dict, words: list[str]) -> list[list[int]]:
    """The ids of every word of a tokenizer that drops white space."""
    return [e.ids for e in _tokenizer(state).encode_batch(words, add_special_tokens=False)]


def count(state: dict, texts: Iterable[str]) -> list[int]:
    """How many tokens each text has."""
    texts = list(texts)
    if state["name"].endswith(".model"):
        model = state.setdefault("pieces", None) or sentencepiece.SentencePieceProcessor(model_proto=state["file"])
        state["pieces"] = model
        return [len(ids) for ids in model.encode(texts, num_threads=1)]
    if not _drops_space(state):
        return [len(encode(state, text)) for text in texts]
    known = state.setdefault("counts", {})
    found = []
    for text in texts:
        words = text.encode("utf-8", "replace").split()  # ASCII white space only
        new = list({w for w in words if w not in known})
        if new:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                new = list(set(words))
            known.update(zip(new, map(len, _tokenizer(state).encode_batch_fast([w.decode() for w in new], add_special_tokens=False)), strict=True))
        found.append(sum(map(known.__getitem__, words)))
    return found
