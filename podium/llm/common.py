"""Helpers shared by the text operators: stored intermediate tables and column names."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from podium.sources.workspace import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared checkpoint folder and read it back.

    Later steps then neither recompute its lineage nor depend on the executors
    that made it.
    """
    path = f"{shared_dir(df.sparkSession)}/podium-llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(taken: Iterable[str], base: str) -> str:
    """``base``, or ``base`` with underscores before it until no column in ``taken`` has that name."""
    used = {c.lower() for c in taken}
    while base.lower() in used:
        base = "_" + base
    return base


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
