"""Spark session construction and checkpoint-folder lookup."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock (timestamps are stored naive in
# UTC), adaptive execution with skew-join splitting, and ANSI-off arithmetic is
# not assumed anywhere (ratios use try_divide).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Skip per-call Python call-site capture; plans here are built from
    # thousands of column expressions and the capture dominates build time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # A union of differently partitioned children must not claim a partitioning
    # (avoids a planner mismatch when such a union feeds a sort-merge join).
    "spark.sql.unionOutputPartitioning": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "growthlens") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    # Analysis errors are raised to the caller; do not also log them.
    jvm = spark._jvm
    logger = jvm.org.apache.logging.log4j.LogManager.getLogger("DataFrameQueryContextLogger")
    jvm.org.apache.logging.log4j.core.config.Configurator.setLevel(logger.getName(), jvm.org.apache.logging.log4j.Level.OFF)
    return spark


#: Private folders of local sessions by application.
_LOCAL_FOLDERS: dict[str, str] = {}


def bound_batches(spark: SparkSession) -> SparkSession:
    """Hand rows to Python in batches of a few megabytes, however long their texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BASE_CONF["spark.sql.execution.arrow.maxBytesPerBatch"])
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage that every executor sees; a
    missing setting is an error there.  Only a local session, whose driver and
    executors are one process, gets a fresh private folder instead.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        master = spark.conf.get("spark.master", "local")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_FOLDERS:
            _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="growthlens-ckpt-")
        current = _LOCAL_FOLDERS[app]
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Create a new, unique folder under the checkpoint folder for a job's written tables."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet in the shared folder and read it back.

    Cuts the lineage: a lost executor then costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    folder = f"{scratch_dir(spark, name)}/table"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
