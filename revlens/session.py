"""Session settings and shared scratch locations.

Intermediate tables that cut a long lineage, and the outputs of jobs that
write files, go under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so a job
can lose executors and still find what it wrote. Only when the setting is
missing (a local run or a test) does this module pick a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CKPT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "revlens", **conf: str) -> SparkSession:
    """A session with the settings the library's plans expect.

    Adaptive execution re-plans joins from runtime sizes (a side is only
    broadcast once its real size is known to be small), coalesces small
    shuffle partitions and splits skewed ones. Time zone is UTC because the
    data's times are epoch seconds.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset, the
    SparkContext's checkpoint folder is used, and if that is unset too, a
    folder of our own is made and registered with the SparkContext; that
    only happens in local runs.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CKPT_KEY, None) or sc.getConf().get(_CKPT_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {_CKPT_KEY} to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, name: str = "stage"):
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used between the steps of iterative or multi-use plans: a lost executor
    then never forces a recomputation of earlier steps, the plan is computed
    once (a plain RDD checkpoint computes it twice), and the table read back
    carries file sizes that adaptive execution uses to plan the next joins.
    The table is deleted when the application ends, as results may read it until then.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    staged = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    staged.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(staged)
    return spark.read.parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, on the file system that its path names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def committed_folders(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``parent`` starting with ``prefix`` whose write committed.

    A Spark write commits by placing ``_SUCCESS`` in its output folder; a
    folder without it is a write that stopped half way. Listing goes
    through the Hadoop file system of the path, so it works on any store.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)
