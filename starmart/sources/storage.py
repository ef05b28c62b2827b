"""Where jobs write intermediate and output folders.

Jobs that write (the warehouse build, exports, quarantine, streaming
state) need a folder every executor can reach. The cluster names it in
``spark.checkpoint.dir``; jobs create a fresh, uniquely named subfolder
there for each run, so a lazy result stays readable after the call
returns and reruns never collide. Only a local session without that
setting gets a private temporary folder, since then the one machine is
the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set from the session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="starmart-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work folder (not yet created)."""
    return shared_work_dir(spark).rstrip("/") + f"/{name}-{uuid.uuid4().hex}"
