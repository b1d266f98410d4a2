"""Exact copies, near copies and repeated lines against brute force on small tables."""

import random
from collections import Counter

import pytest
import xxhash

from podium.llm import components, exact_dedup, line_dedup, simhash


@pytest.mark.parametrize("digest_bits", [256, 4])  # four bits make different texts share a digest
def test_exact_groups(odd_docs, digest_bits):
    rows = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    expected = Counter()
    for doc_id, text in rows:
        same = [i for i, t in rows if t == text]
        expected[doc_id, max((i for i in same if i is not None), default=None), len(same)] += 1
    found = exact_dedup.groups(odd_docs, "doc_id", "text", digest_bits).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len({t for _, t in rows})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_drop_exact_copies(odd_docs, no_docs):
    kept = exact_dedup.drop_copies(odd_docs, "doc_id", "text")
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    assert Counter(r.text or "" for r in rows) == Counter({r.text or "" for r in odd_docs.collect()})
    assert next(r for r in rows if r.text and r.text.endswith("lazy dog")).doc_id == 2
    assert exact_dedup.drop_copies(no_docs, "doc_id", "text").count() == 0


def _simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_docs):
    for r in simhash.fingerprints(odd_docs, "text").collect():
        assert r.fingerprint % 2**64 == _simhash(r.text)


@pytest.mark.parametrize("skewed", [False, True])
def test_near_groups(spark, skewed):
    rng = random.Random(7)
    seeds = [rng.getrandbits(64) & (0xFFFF if skewed else 2**64 - 1) for _ in range(60)]
    values = [0] + [s ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2**64 - 1) for s in seeds for _ in range(6)]
    rows = [(i if i % 9 else None, v - 2**64 if v >> 63 else v) for i, v in enumerate(values)]
    near = {v: {w for _, w in rows if bin((v ^ w) & (2**64 - 1)).count("1") <= 3} for _, v in rows}

    def reachable(v):
        seen, todo = {v}, [v]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    expected = {v: min((i for i, w in rows if w in reachable(v) and i is not None), default=None) for _, v in rows}
    docs = spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint")
    assert {r.fingerprint: r.component for r in simhash.link(docs, "doc_id", "fingerprint").collect()} == expected


def test_thresholds_miss_no_pair():
    import numpy as np

    for n in (10, 10**6, 10**9):
        plan = simhash.plan_search(n, np.full((64, 64), n / 4) + np.eye(64) * n / 4, 3)
        assert sum(plan.thresholds) == 3 - len(plan.parts) + 1
        assert sorted(b for part in plan.parts for b in part) == list(range(64))


def test_drop_near_copies(odd_docs, no_docs):
    once = exact_dedup.drop_copies(odd_docs, "doc_id", "text")
    kept = simhash.drop_near_copies(once, "doc_id", "text")
    assert kept.columns == odd_docs.columns
    assert len([r for r in kept.collect() if not (r.text or "").split()]) == 1
    assert simhash.drop_near_copies(no_docs, "doc_id", "text").count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (100, 101)], "a bigint, b bigint")
    found = {r.node: r.component for r in components.components(links, "a", "b").collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize(("vocabulary", "shortest", "longest"), [(40, 3, 20), (400, 50, 160), (6, 1, 6)])
def test_repeated_lines(spark, vocabulary, shortest, longest):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(vocabulary)]
    base = [rng.sample(words, rng.randint(shortest, longest)) for _ in range(25)]
    docs = []
    for doc_id in range(40):
        lines = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(base))
            for _ in range(rng.randint(0, 3 + len(line) // 10)):
                line[rng.randrange(len(line))] = rng.choice(words)
            lines.append(rng.choice([" ", "\t"]).join(line).replace("w1", "W1"))
        docs.append((doc_id, "\n".join(lines)))
    seen, expected = [], {None: None}
    for doc_id, text in docs:
        kept = []
        for line in text.split("\n"):
            own = set(line.lower().split())
            gone = any(5 * len(own & other) >= 4 * len(own | other) for other in seen)
            kept += [] if gone else [line]
            seen += [own] if own else []
        expected[doc_id] = "\n".join(kept)
    table = spark.createDataFrame([*docs, (None, None)], "doc_id bigint, text string")
    found = line_dedup.remove_repeated_lines(table, "doc_id", "text").collect()
    assert {r.doc_id: r.text for r in found} == expected


def test_short_lines_repeat_too(spark):
    docs = [(1, "All rights reserved.\n\none two three four\nyes"), (2, "all rights  reserved.\n\none two three four five\nno\nYES")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string"), "doc_id", "text").collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in found} == {1: (docs[0][1], []), 2: ("\nno", [0, 2, 4])}


def test_repeated_lines_of_odd_rows(odd_docs, no_docs):
    found = line_dedup.remove_repeated_lines(odd_docs, "doc_id", "text")
    assert found.columns == [*odd_docs.columns, "removed_lines"]
    assert found.count() == odd_docs.count()
    assert line_dedup.remove_repeated_lines(no_docs, "doc_id", "text").count() == 0


def test_words_with_equal_hashes_differ(spark):
    # Made-up words whose hashes agree in all the bits that a word is known by.
    one, other = "x1539818", "x2692465"
    rest = "five more words follow here"
    texts = [one, other, f"{one} {rest}", f"{other} {rest}", f"{other} {rest}", f"{other} {rest} again", f"{one} {rest} indeed"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.removed_lines for r in line_dedup.remove_repeated_lines(table, "doc_id", "text").collect()}
    assert found == {0: [], 1: [], 2: [], 3: [], 4: [0], 5: [0], 6: [0]}


def test_lines_without_a_similar_one_are_not_stored_by_word(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.sample(words, 12)) for _ in range(40)]
    table = spark.createDataFrame(list(enumerate([*texts, texts[7] + " more"])), "doc_id bigint, text string")
    kept, write = {}, line_dedup.stored

    def stored(df, name):
        kept[name] = write(df, name)
        return kept[name]

    monkeypatch.setattr(line_dedup, "stored", stored)
    found = line_dedup.remove_repeated_lines(table, "doc_id", "text").where("size(removed_lines) > 0").collect()
    assert [r.doc_id for r in found] == [40]
    assert kept["line-words"].select("signature").distinct().count() == 2


def test_texts_are_taken_apart_three_times(spark, monkeypatch):
    """For digests and word counts, for the index, and to remove lines; the fourth call adds up the word counts."""
    first = "\n a\x0bB c\x0cd\re  f"
    table = spark.createDataFrame([(None, first), (None, first), (1, "x\nf e d C b"), (2, "a b c d\n\nA b c d e F g")], "doc_id bigint, text string")
    calls, frame = [], type(table)
    run = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda self, *args, **kwargs: calls.append(args) or run(self, *args, **kwargs))
    found = line_dedup.remove_repeated_lines(table, "doc_id", "text").collect()
    assert sorted((r.doc_id or 0, r.removed_lines) for r in found) == [(0, []), (0, []), (1, [1]), (2, [2])]
    assert len(calls) == 4


def test_variants_of_a_line_are_not_all_paired(spark, monkeypatch):
    """The earliest lines with the words that the variants share are of another kind, so these words do not lead straight to the first variant."""
    shared, common = [f"s{i}" for i in range(18)], [f"c{i}" for i in range(16)]
    parts = [shared[i : i + 5] for i in (0, 5, 10, 13)]
    first = [" ".join(part + common[at : at + 15]) for at in (0, 1) for part in parts]
    texts = ["\n".join(first), "\n".join([" ".join(common)] * 130)]
    texts += [" ".join([*shared, f"x{i}", f"y{i}"]) for i in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    rows, write = {}, line_dedup.stored

    def stored(df, name):
        written = write(df, name)
        rows[name] = written.count()
        return written

    monkeypatch.setattr(line_dedup, "stored", stored)
    found = line_dedup.remove_repeated_lines(table, "doc_id", "text").where("size(removed_lines) > 0").collect()
    assert {r.doc_id: r.removed_lines for r in found} == {0: [4, 5, 6, 7], 1: list(range(1, 130))} | {i: [0] for i in range(3, 62)}
    assert max(rows.values()) <= 5 * (8 + 130 + 60), rows  # a line of 20 words is known by 5 of them
