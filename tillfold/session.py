"""Spark session setup, shared scratch storage and library configuration."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillfold.folders import Folder

MAX_ROWS_PER_TASK = "spark.tillfold.maxRowsPerTask"
MAX_BROADCAST_BYTES = "spark.tillfold.maxBroadcastBytes"
CALLS_PER_TASK = "spark.tillfold.model.callsPerTask"
ROWS_PER_SLICE = "spark.tillfold.rowsPerSlice"
_DEFAULT_LIMITS = {
    MAX_ROWS_PER_TASK: 50_000,
    MAX_BROADCAST_BYTES: 64 * 2**20,
    CALLS_PER_TASK: 4,
    ROWS_PER_SLICE: 250_000,
}
_shipped_applications: set[str] = set()


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings do not affect results."""
    return SparkSession.builder.appName("tillfold").config(
        map={
            # Till rows compress to a few bytes each, so even small files are worth splitting.
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # Let long-running streams clean up the checkpoints of completed batches.
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )


def limit(spark: SparkSession, config_key: str) -> int:
    """Return the configured value of one of the limits above, or its default if unset."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for rows that are small but expensive to process."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillfold-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/tillfold-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so tasks can import it on executors where it is not installed."""
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    sc = spark.sparkContext
    # A package imported from an archive has already been distributed by spark-submit.
    if sc.applicationId in _shipped_applications or not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Folder(spark, f"{resolve_output_dir(spark, None)}.zip")
    target.write(buffer.getvalue())
    sc.addPyFile(target.path)
    _shipped_applications.add(sc.applicationId)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
