"""Language identification and quality rules: held-out accuracy, counts and odd rows."""

import math
import os
import pickle
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podium.llm import char_lm, language_id, queries, quality_rules
from podium.llm.common import stored


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = queries.document_language(spark, sf001).where("held_out").join(truth, "doc_id").collect()
    assert len(found) > 100
    assert sum(r.lang_pred == r.lang for r in found) / len(found) > 0.97


def test_probabilities_add_up(spark):
    docs = spark.createDataFrame([("abracadabra abc cab",), ("bacca rabba",)], "t string").withColumn("g", F.lit("x"))
    model = char_lm.fit(docs, "g", "t", letters_only=True, modified=True)
    letters = sorted(set("abracadabra abc cab"))
    for context in ("", "abra", "zzz", " ab"):
        total = 0.0
        for letter in letters:
            whole, part = (char_lm.totals(model, [t], ["x"])[0][0, 0] for t in (context + letter, context or "\0"))
            total += math.exp(whole - (part if context else 0.0))
        assert 0.5 < total <= 1.0 + 1e-5


def test_every_n_gram_has_its_own_count(spark):
    rng = random.Random(5)
    # Made-up text: random characters, so that nearly every n-gram is a different one.
    docs = [(g, "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(10_000))) for g in ("x", "y")]
    model = char_lm.fit(spark.createDataFrame(docs, "g string, t string"), "g", "t", letters_only=True, modified=False)
    padded = [(g, "\0" * 4 + t) for g, t in docs]
    grams = {(g, t[i - size : i]) for g, t in padded for size in range(1, 6) for i in range(5, len(t) + 1)}
    contexts = {(g, t[i - size : i - 1]) for g, t in padded for size in range(1, 6) for i in range(5, len(t) + 1)}
    assert len(model.gram_keys) == len(grams)
    assert len(model.context_keys) == len(contexts)
    # The driver holds no n-grams, only where they are.
    assert sum(len(pickle.dumps(value)) for name, value in vars(model).items() if name != "shared_reads") < 5000


def test_language_of_odd_rows(odd_docs, no_docs):
    model = language_id.fit(odd_docs, "text", "lang")
    found = stored(language_id.identify(odd_docs, model, "text", "measured"), "t")
    judged = language_id.reject(found, F.col("lang").isNotNull(), "measured").collect()
    assert len(judged) == odd_docs.count()
    for r in judged:
        assert (r.measured.language == "und") == (not any(map(str.isalpha, r.text or "")))
        assert 0 <= r.measured.score <= 1
    nothing = language_id.fit(no_docs, "text", "lang")
    assert {r.identified.language for r in language_id.identify(odd_docs, nothing, "text").collect()} == {"und"}
    assert language_id.identify(no_docs, model, "text").count() == 0


def _counts(text):
    words = text.encode().split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("extra", ["", "a b c d e f a b c d e\na b c d e\na b c d e\n\n #x & ü|"])
def test_quality_counts(spark, odd_docs, extra):
    docs = odd_docs.union(spark.createDataFrame([(99, extra, "en", "x")], odd_docs.schema))
    model = quality_rules.fit(docs, "text", "lang")
    measured = stored(quality_rules.measure(docs, model, "text", "lang", "found"), "t")
    rows = quality_rules.judge(measured, "lang", "found").collect()
    assert len(rows) == docs.count()
    for r in rows:
        words, _, _, _, repeated = expected = _counts(r.text or "")
        assert tuple(r.found)[:5] == expected
        assert r.found.base_failed == (words < 10 or 100 * repeated > 20 * words)
        assert not (r.kept and r.found.base_failed)


def test_junk_is_rejected_and_good_text_kept(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text", "lang")
    # Made-up text: characters that no document of the language strings together.
    odd = spark.createDataFrame([(-1, " ".join(f"qxzj{i}vkwq" for i in range(60)), "en")], docs.schema)
    docs = docs.union(odd)
    measured = stored(quality_rules.measure(docs, quality_rules.fit(docs, "text", "lang"), "text", "lang"), "t")
    judged = quality_rules.judge(measured, "lang")
    assert not judged.where("doc_id = -1").first().kept
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality")
    passed = judged.where("NOT measured.base_failed").join(labels, "doc_id")
    share = {r.quality: r.share for r in passed.groupBy("quality").agg(F.avg(F.expr("int(NOT kept)")).alias("share")).collect()}
    assert share[0] > 0.4
    assert share[1] < 0.01


@pytest.mark.parametrize("letters_only", [True, False])
@pytest.mark.parametrize("piece", [1, 7, 20])
def test_long_texts_read_alike_in_pieces(monkeypatch, letters_only, piece):
    rng, reads = random.Random(piece), char_lm.alphabet(letters_only)
    texts = ["".join(rng.choices("abÉ7.  \n\t", k=rng.randint(0, 150))) for _ in range(40)] + ["a" + " " * 300 + "b", " " * 100, ""]

    def windows():
        found = Counter()
        for group in char_lm._pieces(texts, reads):
            grams, which, rows = char_lm._windows(group, reads)
            found.update((row, *grams[i].tolist()) for row, i in zip(rows.tolist(), which.tolist(), strict=True))
        return found

    whole = windows()
    monkeypatch.setattr(char_lm, "PIECE_CHARS", piece)
    assert windows() == whole
