"""Where jobs that persist results put them.

Jobs that write (snapshots, exports, maintained tables, streaming state) write
under the folder the session names in ``spark.checkpoint.dir`` unless the caller
passes an explicit location.  On a cluster that setting must name a shared folder;
only in a local session may it be unset: a temporary folder is then created and
registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
import warnings

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a temporary folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    local = tempfile.mkdtemp(prefix="sintonia-checkpoints-")
    warnings.warn(f"spark.checkpoint.dir is unset; using the local folder {local}. "
                  "Set it to a shared folder on a cluster.", stacklevel=2)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of a writing job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
