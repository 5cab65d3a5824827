"""Reading shipped log lines as a stream and removing the shipper's copies.

The shipper lands batches of rows (the ``access_lines`` schema) as files in a folder;
each trigger reads the next files. A line counts at its first arrival, however late it
was shipped, and never again, however late its copy comes: the bytes of every file that
have arrived are remembered. As lines lie side by side in their files, they join to a
few stretches for each file, and the memory grows with the number of files and not of
lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitpath.operators.intervals import joined, stretches
from hitpath.sources.access_log import ACCESS_LINES_SCHEMA, dedupe_physical
from hitpath.streaming.revisions import Revisions


def read_shipped(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """A streaming DataFrame over the files landed in ``landing_dir``."""
    return (
        spark.readStream.schema(ACCESS_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def seen_lines(folder: str) -> Revisions:
    """The memory of arrived bytes that a job keeps in ``folder``."""
    return Revisions(folder, ("server", "file"), "server string, file string, start long, end long, lines long")


def new_lines(batch: DataFrame, seen: Revisions, batch_id: int) -> DataFrame:
    """Rows of a micro-batch whose line has not arrived before, each line once.

    ``batch`` has the position and ``size`` of every line that arrived, whether the job
    needs it or not, and columns derived from the line alone.
    """
    known = seen.before(batch.sparkSession, batch_id)
    here = [batch[c] == known[c] for c in ("server", "file")]
    inside = (batch["byte_offset"] >= known["start"]) & (batch["byte_offset"] < known["end"])
    return dedupe_physical(batch.join(known, [*here, inside], "left_anti"))


def remember(lines: DataFrame, seen: Revisions, batch_id: int) -> None:
    """Add the bytes of new lines to the memory."""
    covered = stretches(lines)
    seen.write(joined(seen.touched(covered, batch_id).unionByName(covered), "server", "file"), batch_id)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, off the JVM heap),
    unless the session already chose a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(
            key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
