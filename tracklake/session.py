"""Session settings and the shared working folder for jobs that write."""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings every tracklake job assumes: UTC session time, adaptive execution
# (partition coalescing and skew-join splitting) and Arrow for pandas transfer.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.scheduler.mode": "FAIR",
}


def build_session(master: str | None = None, app_name: str = "tracklake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder, which is then set as
    the checkpoint folder too; on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="tracklake-")
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tracklake/{job}-{uuid.uuid4().hex[:12]}"


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run made for its intermediate tables."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df, job: str, folder: str | None = None):
    """Write ``df`` once as a Parquet table under ``folder``, or the shared folder, and read it back.

    Cuts the lineage (a lost executor re-reads the table instead of replaying
    the plan) and lets several downstream branches share one computation.
    """
    spark = df.sparkSession
    path = f"{folder}/{job}-{uuid.uuid4().hex[:12]}" if folder else new_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(tasks: dict, workers: int = 8) -> dict:
    """Run independent zero-argument callables (each launching Spark jobs) at once.

    Spark schedules jobs submitted from several threads side by side, so small
    independent stages share the cluster instead of queueing one by one.
    """
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    spark = SparkSession.getActiveSession()

    def in_own_pool(name: str, task):
        def run():
            # Under the FAIR scheduler each pool gets a fair share of the slots.
            if spark is not None:
                spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"tracklake-{name}")
            return task()
        return run

    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(in_own_pool(name, task)) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
