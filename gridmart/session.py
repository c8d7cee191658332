"""Session-level helpers: shared work folders, filesystem moves, stored intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no such setting, a fresh temporary folder is set
    as the checkpoint folder. On a cluster the setting is required, because
    a machine-local folder would not be visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that all executors share"
        )
    root = tempfile.mkdtemp(prefix="gridmart-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/gridmart/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, which other readers see at once or not at all."""
    fs, jpath = _fs(spark, path)
    if not fs.createNewFile(jpath):
        raise FileExistsError(path)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files below ``path``, skipping hidden and metadata files."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        p = it.next().getPath()
        if not p.getName().startswith(("_", ".")):
            out.append(p.toString())
    return sorted(out)


def list_folder(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Files directly in a folder with their time in milliseconds; none if it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [(s.getPath().toString(), s.getModificationTime()) for s in fs.listStatus(jpath) if s.isFile()]


def stored(df: DataFrame, label: str = "stored") -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    The table is computed once, survives lost executors, and has a known size, so
    Spark itself chooses how to join it: a small one is broadcast, a large one shuffled.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Bytes per task that keep a shuffle partition comfortably inside executor memory.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_settings(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Session settings sized for a job reading about ``input_bytes``.

    Adaptive execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed ones; the shuffle partition count and
    the scan split size aim at ``target_bytes`` per task. Apply them when the
    session is built (``builder.config(k, v)``) or with ``spark.conf.set``.
    """
    partitions = max(200, -(-int(input_bytes) // target_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.python.filterPushdown.enabled": "true",
    }
