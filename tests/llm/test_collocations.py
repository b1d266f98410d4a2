"""Collocations against a brute-force count in plain Python."""

import os
import re
from collections import Counter, defaultdict

import pytest

from podium.llm import collocations, queries

# Made-up sentences with fixed phrases, overlapping repeats and odd white space.
TEXTS = [
    (1, "New York City, new york city! the new deal", "en"),
    (2, "a a a a a. the the the of the", "en"),
    (3, "new york\x0bcity\tof  new york city\x00 x", "en"),
    (4, "ÉTÉ été . ÉTÉ été;ÉTÉ été ÉTÉ été", None),
    (5, None, "en"),
    (None, " .,; ", "en"),
    (6, "", None),
    (7, "das neue haus das neue haus das neue auto", "de"),
]


def expected(rows, least, longest, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, of in counts.items():
        candidates = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            around = (q for q, b in candidates.items() if b >= a and len(q) > len(p))
            if any(q[i : i + len(p)] == p for q in around for i in range(len(q) - len(p) + 1)):
                continue
            cuts = [(1000 * a * words[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("least, longest, top, block", [(1, 5, 100, 10), (2, 5, 4, 10**6), (2, 3, 100, 10), (3, 5, 100, 10**6)])
def test_collocations(spark, monkeypatch, least, longest, top, block):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    rows = [*TEXTS, TEXTS[0], TEXTS[6]] * 2
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, lang string, phrase string").repartition(3)
    found = collocations.collocations(docs, "lang", "text", least, longest, top)
    assert sorted(map(tuple, found.collect())) == expected(rows, least, longest, top)


def test_no_texts(no_docs):
    assert collocations.collocations(no_docs, "lang", "text").collect() == []


def test_large_counts_stay_exact(spark, monkeypatch):
    big = 3 * 10**12  # as in a corpus of many terabytes, made up here
    counts = [("en", 0, "", big), ("en", 1, "a", 10**11 + 7), ("en", 1, "b", 10**10 + 1), ("en", 2, "a b", 10**10 - 3)]
    table = spark.createDataFrame(counts, "group string, words int, phrase string, n bigint")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: table)
    [row] = collocations.collocations(table, "group", "phrase").collect()
    assert row.score == 1000 * (10**10 - 3) * big // ((10**11 + 7) * (10**10 + 1))


def test_stored_documents(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text", "lang").collect()
    found = queries.characteristic_phrases(spark, odd_dir)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 100, 5, 2000)
