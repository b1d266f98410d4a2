"""Reading and writing stored tables.

Input tables are Parquet datasets named ``<root>/<name>.parquet``.  Tables the
jobs write are published as versions: each write goes to a fresh directory
``<root>/<name>/v=<token>`` and becomes visible only when a one-row entry naming
it is appended to ``<root>/<name>/_versions``.  A reader therefore sees either
the previous complete table or the new complete table, never a half-written
one, and a job may read a table and replace it in the same run.  Older
versions are left in place; nothing here deletes data.

Each published version also records a ``run_key``, a fingerprint of the
inputs that produced it, so a job that stopped half way can skip the tables it
already published for the same inputs when it is restarted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.sources import schemas

_VERSIONS = "_versions"
_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("token", T.StringType(), False),
        T.StructField("run_key", T.StringType(), True),
        T.StructField("rows", T.LongType(), True),
    ]
)


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def table_path(root: str, name: str) -> str:
    """Location of an input table: ``<root>/<name>.parquet``."""
    return _join(root, f"{name}.parquet")


def _schema_for(name: str, schema: T.StructType | None) -> T.StructType | None:
    return schema if schema is not None else schemas.ALL_TABLES.get(name)


def _read_parquet(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def latest_version(spark: SparkSession, root: str, name: str) -> dict | None:
    """The newest published version of ``name`` under ``root``, or None."""
    try:
        log = spark.read.schema(_VERSION_SCHEMA).parquet(_join(root, name, _VERSIONS))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    row = log.orderBy(F.col("token").desc()).limit(1).collect()
    return row[0].asDict() if row else None


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    A published version written by these jobs takes precedence over a plain
    ``<name>.parquet`` dataset, so a job's outputs can stand in for its inputs.
    """
    schema = _schema_for(name, schema)
    version = latest_version(spark, root, name)
    if version is not None:
        return _read_parquet(spark, _join(root, name, f"v={version['token']}"), schema)
    return _read_parquet(spark, table_path(root, name), schema)


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    run_key: str | None = None,
) -> DataFrame:
    """Publish ``df`` as the new version of table ``name`` and return it re-read.

    Only this table changes; other tables under ``root`` are untouched.  The
    returned DataFrame reads the stored files, so later steps do not recompute
    the lineage that produced them.
    """
    return publish_table(df, root, name, run_key)[0]


def publish_table(
    df: DataFrame,
    root: str,
    name: str,
    run_key: str | None = None,
) -> tuple[DataFrame, int]:
    """As :func:`write_table`, also returning the number of rows written."""
    spark = df.sparkSession
    token = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = _join(root, name, f"v={token}")
    # The row count is gathered while the rows are written, not by a second job.
    written = Observation(f"rows_{token}")
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(target)
    stored = _read_parquet(spark, target, df.schema)
    rows = int(written.get["rows"])
    entry = spark.createDataFrame([(token, run_key, rows)], _VERSION_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_join(root, name, _VERSIONS))
    return stored, rows


def published_rows(spark: SparkSession, root: str, name: str, run_key: str) -> int | None:
    """Row count of the newest version of ``name`` if it was made for ``run_key``."""
    version = latest_version(spark, root, name)
    if version is not None and version["run_key"] == run_key:
        return int(version["rows"])
    return None


def input_fingerprint(df: DataFrame, key_columns: list[str]) -> str:
    """A fingerprint of a table's contents over ``key_columns``.

    Computed as one distributed aggregate (row count and an order-free hash
    sum), so it costs one scan of the named columns only.
    """
    cols = [F.col(c) for c in key_columns]
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h"),
    ).collect()[0]
    return f"{row['n']}-{row['h']}"
