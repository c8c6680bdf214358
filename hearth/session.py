"""Session helpers: shared work folders for materialised tables and models.

Jobs that write tables, models or streaming checkpoints put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is absent and Spark runs in local mode do we create a private folder
for the session, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    app = sc.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="hearth-")
    _LOCAL_ROOTS[app] = root
    return root


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the checkpoint root for one job's outputs.

    With ``fresh`` each call gets its own sub-folder, so runs never overwrite
    each other's outputs.
    """
    path = os.path.join(checkpoint_root(spark), "hearth", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex[:12])
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
