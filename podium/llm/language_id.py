"""Language identification with one character language model per language.

A text is given the language whose interpolated Kneser-Ney model needs the
fewest bits per character for it.  It is rejected when even that model needs far
more bits than it does for texts that were labelled with its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm import char_lm
from podium.llm.char_lm import Model, totals

UNDETERMINED = "und"
ALLOWED_SPREADS = 6.0
"""Interquartile ranges above the median at which a text counts as written in no known language."""
SHORT_TEXT_BITS = 60.0
"""Further bits allowed to a whole text, so that short ones may vary more."""

RESULT = T.StructType(
    [
        T.StructField("language", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("letters", T.LongType()),
        T.StructField("bits", T.DoubleType()),
    ]
)


def fit(labelled: DataFrame, text: str, language: str) -> Model:
    """Learn every language from all rows that have a text and a language."""
    return char_lm.fit(labelled, language, text, letters_only=True, modified=False)


def identify(docs: DataFrame, model: Model, text: str, into: str = "identified") -> DataFrame:
    """Append struct ``into``: the best language, its probability, letters read, bits per letter.

    A null text, one without a letter, and any text under a model that knows no
    language are undetermined with score 0.  A column already named ``into`` is
    replaced; equal cross-entropies go to the language first in the alphabet.
    """
    docs = docs.drop(into)
    at = docs.columns.index(next(c for c in docs.columns if c.lower() == text.lower()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, _identify(model, batch.column(at).to_pylist())], [*batch.schema.names, into]
            )

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, RESULT)]))


def _identify(model: Model, texts: list[str | None]) -> pa.Array:
    languages = list(model.groups)
    lettered = [t if t and any(map(str.isalpha, t)) else "" for t in texts]
    sums, lengths = totals(model, lettered, languages)
    known = (lengths > 0) & bool(languages)
    if languages:
        best = sums.argmax(axis=1)
        top = sums[np.arange(len(texts)), best]
        score = 1 / np.exp(sums - top[:, None]).sum(axis=1)
        names = np.where(known, np.array(languages, object)[best], UNDETERMINED)
    else:
        top, score, names = np.zeros(len(texts)), np.zeros(len(texts)), np.full(len(texts), UNDETERMINED, object)
    bits = -top / np.log(2) / np.maximum(lengths, 1)
    return pa.StructArray.from_arrays(
        [
            pa.array(names.tolist(), pa.string()),
            pa.array(np.where(known, score, 0.0)),
            pa.array(lengths),
            pa.array(bits, mask=~known),
        ],
        names=RESULT.names,
    )


def reject(identified: DataFrame, calibration: F.Column, column: str = "identified", into: str = "rejected") -> DataFrame:
    """Append boolean ``into``: the text is undetermined or unlike all known languages.

    The limit of a language is taken from the bits per letter of the rows where
    ``calibration`` holds and that were given this language.  ``identified`` is
    read twice, so it should be a stored table.  There is one limit for each
    language of the model, few enough to broadcast.  A language without
    calibration rows rejects nothing.
    """
    language = F.col(f"{column}.language")
    limits = (
        identified.where(calibration & F.col(f"{column}.bits").isNotNull())
        .groupBy(language.alias("_limit_language"))
        .agg(F.percentile_approx(f"{column}.bits", [0.25, 0.5, 0.75], 10_000).alias("_limit_bits"))
    )
    low, middle, high = (F.col("_limit_bits")[i] for i in range(3))
    allowed = middle + ALLOWED_SPREADS * F.greatest(high - low, F.lit(0.1)) + SHORT_TEXT_BITS / F.col(f"{column}.letters")
    over = F.coalesce(F.col(f"{column}.bits") > allowed, F.lit(False))
    return (
        identified.drop(into)
        .join(F.broadcast(limits), language == F.col("_limit_language"), "left")
        .withColumn(into, (language == UNDETERMINED) | over)
        .drop("_limit_language", "_limit_bits")
    )
