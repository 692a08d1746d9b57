"""Where jobs put the files they write.

Jobs that write exports, tables or streaming progress place them under the
shared folder the cluster names in ``spark.checkpoint.dir``. The setting is read
from the session. Only a local session without it (a notebook or a test) gets a
fresh folder of its own.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Spark's setting to remove a query's shuffle files as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A cluster session must name one; a local session without one gets a new
    temporary folder, which also becomes its RDD checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="cinecat-")
    sc.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cinecat/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def materialize(df, label: str):
    """Write an intermediate result once as Parquet under the shared checkpoint
    folder and read it back.

    Used where a plan reads the same intermediate in several branches: the
    branches then scan the written table instead of each recomputing it, and
    the lineage is cut so a lost executor does not replay the upstream work. The
    shuffle files of the write are of no more use then, and Spark removes them at
    once instead of at some later garbage collection of the driver.
    """
    spark = df.sparkSession
    folder = new_folder(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(folder)
