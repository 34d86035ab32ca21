"""Shared working folders and run timestamps.

Intermediate tables and streaming checkpoints live under the folder the cluster
names in ``spark.checkpoint.dir``, which every executor can reach. Only when it is
unset on a local master (tests, a laptop) is a fresh local folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set for the session (and its RDD checkpoints) when needed."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="strata-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path (not yet created) under the checkpoint root."""
    return f"{checkpoint_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str | int]) -> Iterator[None]:
    """Within it, what Spark runs for the session has these settings; then the earlier ones hold again."""
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def run_timestamp() -> datetime:
    """One instant for a whole run, taken when the run starts."""
    return datetime.now(timezone.utc)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for intermediate results that a job reads more than once (model
    training passes, small aggregates joined back); a lost executor then
    re-reads the checkpoint instead of recomputing from the landed tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_list(df):
    """Write a short list, such as the files of one run, and return it as stored.

    Unlike a checkpoint, its size is known to Spark when it plans a join.
    """
    path = scratch_dir(df.sparkSession, "list")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
