"""Session settings, shared storage locations and lineage cutting.

Jobs write their outputs (models, quarantine tables, exports) below a work
folder on shared storage. The folder is ``spark.parcelval.workDir`` when set,
else a ``parcelval`` folder inside the cluster's ``spark.checkpoint.dir``.
Every run takes a fresh sub-folder, so a job never overwrites or deletes data
it did not write itself.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "spark.parcelval.workDir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Local sessions run many small shuffles; smaller target partitions keep every core busy.
LOCAL_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "parcelval",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        settings.update(LOCAL_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    A session without ``spark.checkpoint.dir`` only gets a private folder when
    it runs in local mode; on a cluster the setting is required, because a
    machine-local folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="parcelval-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Base folder for job outputs on shared storage."""
    configured = spark.conf.get(WORK_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/parcelval"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


# Lists that collect the tables written by cut_lineage, the innermost one last.
_collecting: list[list[str]] = []


def cut_lineage(df: DataFrame, partition: str | None = None) -> DataFrame:
    """Write ``df`` once as a table in the shared checkpoint folder and read it back.

    The result has no lineage, survives the loss of any executor, and, unlike
    an RDD checkpoint, is computed only once. With ``partition`` rows of one
    value of that column lie in one folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    if _collecting:
        _collecting[-1].append(path)
    writer = df.write.mode("errorifexists")
    if partition is None:
        writer.parquet(path)
        return spark.read.parquet(path)
    writer.partitionBy(partition).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


@contextmanager
def collected_tables() -> Iterator[list[str]]:
    """The paths of the tables that ``cut_lineage`` writes inside the block, outside of inner blocks."""
    paths: list[str] = []
    _collecting.append(paths)
    try:
        yield paths
    finally:
        _collecting.remove(paths)


def remove_tables(spark: SparkSession, collected: list[str], needed: DataFrame) -> None:
    """Delete tables that ``collected_tables`` lists, except those that ``needed`` still reads."""
    read = needed.inputFiles()
    for path in [p for p in collected if not any(p in file for file in read)]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        collected.remove(path)
