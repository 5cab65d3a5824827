"""Where jobs write their outputs and intermediate tables.

Jobs that persist results write under a folder the caller names. When the
caller names none, they write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at storage every executor
can reach; each run gets its own sub-folder so that runs never collide.
"""

from __future__ import annotations

import glob
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

#: Applications whose workers have the package.
_SHIPPED: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the session must name one (``spark.checkpoint.dir``), since
    a machine-local folder would not be visible to the other executors. A
    single-machine session (``local`` master) without one gets a fresh
    scratch folder, recorded in the session so later jobs reuse it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = _context_checkpoint_dir(spark)
    if not path:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors, "
                "or pass an explicit output folder"
            )
        path = tempfile.mkdtemp(prefix="hitpath-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def parallelism(spark: SparkSession) -> int:
    """Task slots of the session: the default parallelism, or the shuffle
    partition count where the SparkContext is not reachable (Spark Connect)."""
    try:
        return max(1, spark.sparkContext.defaultParallelism)
    except Exception:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def new_run_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """The output folder of one job run: ``out_dir`` or a fresh shared sub-folder."""
    if out_dir:
        return out_dir
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this library importable in the session's Python workers.

    Jobs with pandas or Arrow functions call this first. The package is sent to
    the executors once per application, so it need not be installed on them, and
    what its modules load or cache stays in a worker from one task to the next.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = os.path.realpath(tempfile.mkdtemp(prefix="hitpath-code-"))
    archive = os.path.join(folder, "hitpath.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(glob.glob(os.path.join(root, "**", "*.py"), recursive=True)):
            out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)


def recommended_conf(shuffle_partitions: int) -> dict[str, str]:
    """Session settings the jobs are designed for.

    - adaptive execution re-plans joins at run time (a vocabulary or
      statistics table under the broadcast threshold is broadcast), merges
      small shuffle partitions and splits skewed ones;
    - ``shuffle_partitions`` should give partitions of roughly 128-256 MB
      of shuffled data: about total shuffled bytes / 200 MB;
    - streaming state lives in RocksDB, off the JVM heap.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(192 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
