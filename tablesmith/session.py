"""Session and working-folder helpers.

Jobs that must cut lineage or write intermediate tables do so under the shared
folder the cluster names in ``spark.checkpoint.dir``; they never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def build_session(app_name: str = "tablesmith", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``SparkContext.getCheckpointDir()`` first, then the
    ``spark.checkpoint.dir`` setting. Raises when neither is set, because a
    job that survives executor loss needs a folder every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/tablesmith/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(actions: Iterable[Callable[[], object]], max_workers: int = 8) -> list:
    """Run independent Spark actions (e.g. writes of separate tables) from driver threads.

    Each action is its own Spark job; submitting them together lets small jobs
    share the cluster instead of running one after another. Results come back
    in order and the first error is raised.
    """
    todo = list(actions)
    if len(todo) <= 1:
        return [a() for a in todo]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(todo))) as pool:
        return [f.result() for f in [pool.submit(a) for a in todo]]
