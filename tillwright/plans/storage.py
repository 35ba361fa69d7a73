"""Where jobs write: fresh folders under the cluster's shared checkpoint folder.

Jobs that publish results (exports, snapshots, stream sinks and their
progress) write to a caller-given folder. When none is given they take a new
folder under the session's checkpoint folder (``spark.checkpoint.dir``), which
on a cluster is shared storage that survives the loss of an executor. A session
without one uses a folder in its warehouse, which is shared in the same way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; where it is unset, one in the warehouse is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
