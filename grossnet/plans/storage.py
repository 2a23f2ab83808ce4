"""Where jobs put the tables they write.

Jobs write into the shared folder the session names as its checkpoint
directory (``spark.checkpoint.dir``), which on a cluster is reachable from
every executor. A local session that names none gets a ``checkpoints`` folder
under its warehouse directory, which is also set as its checkpoint directory.
On a cluster, a local folder would split a table over the executors' own disks,
so there the setting is required. Each run takes a fresh sub-folder, so runs
never collide and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; a local session gets one if it was unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/checkpoints")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of ``purpose`` under the shared root."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"
