"""Where the library keeps intermediate data, and table loading.

Intermediate results that must survive the loss of an executor are written
with a reliable ``checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``. A local session without such a folder gets one under its
warehouse folder; on a cluster the setting is required.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch data of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_flowtally_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan is read twice (for instance row numbering, which needs
    per-partition counts and then the rows) so that both reads see the same
    rows and the input is not recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- file system
#
# Folder checks go through Hadoop's FileSystem API, so they work on any store
# Spark can write to (local disk, HDFS, object stores).

SUCCESS_MARKER = "_SUCCESS"


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark job finished writing ``folder``: the committer writes
    the success marker only after every part file is in place."""
    return path_exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def set_aside(spark: SparkSession, folder: str, reason: str, hidden: bool = False) -> str:
    """Rename ``folder`` to a new sibling name ending in ``.<reason>-<id>``
    (or, with ``hidden``, starting with ``_<reason>-`` so readers skip it).

    Used for an unfinished output that must be rebuilt: it is moved out of the
    way, never deleted, so nothing written earlier is lost.
    """
    fs, p = fs_path(spark, folder)
    folder = folder.rstrip("/")
    tag = uuid.uuid4().hex[:12]
    if hidden:
        parent, name = folder.rsplit("/", 1)
        # Readers take a name with "=" for a partition, hidden or not.
        target = f"{parent}/_{reason}-{tag}-{name.replace('=', '-')}"
    else:
        target = f"{folder}.{reason}-{tag}"
    _, t = fs_path(spark, target)
    if not fs.rename(p, t):
        raise OSError(f"could not move {folder} to {target}")
    return target


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible sub-folders of ``folder`` (not starting with _ or .)."""
    fs, p = fs_path(spark, folder)
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)
