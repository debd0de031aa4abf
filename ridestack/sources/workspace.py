"""Where jobs put intermediate and output folders when the caller names none.

Folders go under the shared location the cluster names in
``spark.checkpoint.dir``; each run takes a fresh, uniquely named subfolder so
reruns never collide. Only a local session with no such setting gets a new
private temporary folder, which is then also used as its checkpoint folder.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared working folder of the session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    root = root or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job output"
        )
    root = tempfile.mkdtemp(prefix="ridestack-")
    _LOCAL_ROOTS[sc.applicationId] = root
    sc.setCheckpointDir(f"{root}/checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable shared folder; returns it."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/checkpoints")
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one run of ``label``; nothing is created until written."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
