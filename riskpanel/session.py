"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "riskpanel") -> SparkSession:
    """A local session with the settings the library is tuned for.

    On a cluster, build the session with the cluster's own settings instead;
    the library only relies on adaptive execution and UTC session time.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    local folder is created and registered as the checkpoint folder.  On a
    cluster the setting must name a shared file system.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running riskpanel jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskpanel-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path for a table written by this run."""
    return f"{work_dir(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"


#: Whether Spark generates one function for all steps of a stage.
STAGE_CODE = "spark.sql.codegen.wholeStage"


def materialize(df, name: str = "stage", wide: bool = False):
    """Computes ``df`` once, writes it under the shared work folder and reads it back.

    Used where a costly result (frontier programmes, multi-level scaling)
    feeds several branches, so it is not recomputed per branch.  Writing a
    Parquet table runs the plan once (an RDD checkpoint would run it twice)
    and the table lives in the shared folder, so it survives the loss of an
    executor.

    Pass ``wide`` where dozens of columns are worked out.  The one function
    that Spark generates for such a stage is too long for the JVM to compile
    and runs many times slower than a function for each step.
    """
    spark = df.sparkSession
    path, before = fresh_path(spark, name), spark.conf.get(STAGE_CODE)
    if wide:
        spark.conf.set(STAGE_CODE, "false")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        if wide:
            spark.conf.set(STAGE_CODE, before)
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def restartable_table(spark: SparkSession, path: str, build):
    """Reads the finished table at ``path``, or builds and writes it.

    Each attempt writes into its own subfolder; the first subfolder with
    Spark's ``_SUCCESS`` marker is the table.  A stopped attempt leaves an
    unfinished subfolder that is simply ignored, so nothing is overwritten
    or deleted and a restart never duplicates rows.
    """
    hpath, fs = _fs(spark, path)
    if fs.exists(hpath):
        for status in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
            sub = status.getPath().toString()
            if status.isDirectory() and path_exists(spark, f"{sub}/_SUCCESS"):
                return spark.read.parquet(sub)
    attempt = f"{path.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
    build().write.mode("errorifexists").parquet(attempt)
    return spark.read.parquet(attempt)
