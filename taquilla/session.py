"""Where jobs keep intermediate and written tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    ``spark.checkpoint.dir`` wins; otherwise the SparkContext's checkpoint
    folder; otherwise a folder under the SQL warehouse, which is shared
    storage on a cluster just like the tables written there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_taquilla_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job that writes tables."""
    return f"{work_root(spark)}/taquilla-{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has the shared folder to write to."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def saved(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """``df`` written once to the shared work folder, to be read from there.

    Later steps start from the files, so a lost executor repeats none of the
    work before them, and Spark knows how large the table is. Steps that need
    only some values of the columns ``by`` read no others.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder, on whatever storage it is."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return [f.getPath().getName() for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder another place on the same storage, where nothing is yet."""
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    storage = old.getFileSystem(spark._jsc.hadoopConfiguration())
    storage.mkdirs(new.getParent())
    if storage.exists(new) or not storage.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input read as few partitions over all cores before heavy row work.

    Small files (one Parquet row group) arrive as one partition, which would
    run regex-heavy cleaning on a single core. Inputs that already have at
    least ``min_partitions`` (default: the default parallelism) pass
    untouched, so large inputs are never reshuffled.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def run_together(*jobs):
    """Run independent Spark actions from a few driver threads; return their results.

    Small independent writes spend most of their time in per-job overhead;
    submitted together, their tasks share the executors instead of waiting
    in line. Any failure is raised after all have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(len(jobs), 8))) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
