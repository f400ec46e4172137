"""Where jobs write."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for the intermediate and stored tables of this session.

    ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``) names it.  It
    must be a folder that the driver and all executors see, so every cluster has to
    set it.  Only a session without executors of its own gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="starweave-"))
    return context.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/starweave/{purpose}-{uuid.uuid4().hex[:12]}"
