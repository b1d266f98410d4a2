"""Where jobs keep the tables they write when the caller names no location.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Only a local-mode
session without that setting gets a fresh folder of its own, since there all
tasks run on one machine.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

from podium import release_key


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder reachable by all executors"
        )
    folder = tempfile.mkdtemp(prefix="podium-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


STREAM_STATE = "1"
"""Format of what streams keep between runs; change it only when older state can't be read."""


def stream_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """As :func:`job_dir`, but the same for every release, so that a stream goes on where it stopped."""
    digest = hashlib.sha1("\x00".join([STREAM_STATE, *inputs]).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/podium/{job}/{digest}"


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable output folder for ``job`` run on ``inputs``.

    The same job on the same input paths always gets the same folder, so a
    restarted run finds what an interrupted one already published.
    """
    digest = hashlib.sha1("\x00".join([release_key(), *inputs]).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/podium/{job}/{digest}"
