"""Session helpers: where jobs keep their tables and checkpoints."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its
    own, which is then recorded on the session so later calls agree.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="trafficlens-")
    sc.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def store_path(spark: SparkSession, name: str, source_dir: str) -> str:
    """A stable folder for job ``name`` over the tables in ``source_dir``.

    The folder is keyed by the input folder so that runs over different
    inputs never mix, while a rerun over the same input finds its own state.
    """
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/trafficlens/{name}-{tag}"


def settle(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps start from stored rows, so a lost executor costs its own tasks only.
    Results are lazy and may still read the table, so it stays until that folder is cleared.
    """
    path = f"{checkpoint_root(df.sparkSession)}/trafficlens/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
