"""Rule-based and perplexity-based filtering of documents.

Counting rules reject texts that are too short or repeat themselves.  A modified
Kneser-Ney character model per language, counted by Spark over all documents,
then gives each text a perplexity; texts far below or above what is usual in
their language are rejected too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm import char_lm
from podium.llm.char_lm import Model, totals

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\x0c"
BAND_SPREADS = 1.5
"""Interquartile ranges of log-perplexity from the median to either edge of a language's band."""
SHORT_TEXT_NATS = 40.0
"""Further log-probability allowed to a whole text, so that short ones may vary more."""

RESULT = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "chars")]
    + [T.StructField("base_failed", T.BooleanType()), T.StructField("log_perplexity", T.DoubleType())]
)


def fit(docs: DataFrame, text: str, language: str) -> Model:
    """Count the model of every language over all texts; rows without a language share one."""
    return char_lm.fit(docs.select(F.coalesce(language, F.lit("")).alias("g"), F.col(text).alias("t")), "g", "t", letters_only=False, modified=True)


def measure(docs: DataFrame, model: Model, text: str, language: str, into: str = "measured") -> DataFrame:
    """Append struct ``into`` with the counts, the rules' verdict and the log-perplexity per character.

    A null text counts as empty, fails the rules and has no perplexity, like a
    text in a language the model has not seen.  A column already named ``into``
    is replaced.
    """
    docs = docs.drop(into)
    lower = [c.lower() for c in docs.columns]
    text_at, language_at = lower.index(text.lower()), lower.index(language.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(text_at).to_pylist()]
            languages = [g or "" for g in batch.column(language_at).to_pylist()]
            columns = [*_counts(texts), _log_perplexity(model, texts, languages)]
            n_words, n_repeat = columns[0], columns[4]
            columns.insert(6, (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words))
            arrays = [pa.array(c, from_pandas=True) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.StructArray.from_arrays(arrays, names=RESULT.names)], [*batch.schema.names, into]
            )

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, RESULT)]))


def _counts(texts: list[str]) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines, words in repeated windows, characters."""
    rows = np.zeros((len(texts), 6), np.int64)
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        words = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        spaces = len(data) - len(data.translate(None, SPACE))
        symbols = len(data) - len(data.translate(None, SYMBOLS))
        rows[i] = len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), _repeated(words), len(text)
    return list(rows.T)


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a window of ``REPEAT_WINDOW`` words found twice or more in the text."""
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    ids = pd.factorize(np.fromiter(map(hash, words), np.int64, len(words)))[0].astype(np.uint64)
    windows = ids[:n].copy()
    for i in range(1, REPEAT_WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + ids[i : n + i]
    which, distinct = pd.factorize(windows)
    if len(distinct) == n:
        return 0
    twice = np.bincount(which)[which] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[REPEAT_WINDOW : n + REPEAT_WINDOW] -= twice
    return int((np.cumsum(edges) > 0).sum())


def _log_perplexity(model: Model, texts: list[str], languages: list[str]) -> np.ndarray:
    result = np.full(len(texts), np.nan)
    for language, at in pd.Series(languages).groupby(languages).groups.items():
        if language in model.groups:
            sums, lengths = totals(model, [texts[i] for i in at], [language])
            result[at] = np.where(lengths > 0, -sums[:, 0] / np.maximum(lengths, 1), np.nan)
    return result


def judge(measured: DataFrame, language: str, column: str = "measured", into: str = "kept") -> DataFrame:
    """Append boolean ``into``: the rules passed and the perplexity lies in the language's band.

    Bands come from all rows that pass the rules.  ``measured`` is read twice, so
    it should be a stored table.  There is one band for each language of the
    model, few enough to broadcast.
    """
    log_perplexity, group = F.col(f"{column}.log_perplexity"), F.coalesce(F.col(language), F.lit(""))
    bands = (
        measured.where(~F.col(f"{column}.base_failed") & log_perplexity.isNotNull())
        .groupBy(group.alias("_band_language"))
        .agg(F.percentile_approx(log_perplexity, [0.25, 0.5, 0.75], 10_000).alias("_band"))
    )
    low, middle, high = (F.col("_band")[i] for i in range(3))
    half = BAND_SPREADS * F.greatest(high - low, F.lit(0.02)) + SHORT_TEXT_NATS / F.col(f"{column}.chars")
    outside = F.coalesce(F.abs(log_perplexity - middle) > half, F.lit(False))
    return (
        measured.drop(into)
        .join(F.broadcast(bands), group == F.col("_band_language"), "left")
        .withColumn(into, ~F.col(f"{column}.base_failed") & ~outside)
        .drop("_band_language", "_band")
    )
