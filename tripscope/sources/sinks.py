"""Writers for reports, tables and models.

Reports are small aggregates. They are written as one CSV part with a header by moving all
rows into one partition and sorting inside it, which guarantees the order (a global sort
followed by ``repartition(1)`` does not) and saves a shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def write_single_csv(
    df: DataFrame, path: str, order: Sequence[Column] = (), small: bool = False
) -> None:
    """Overwrite ``path`` with one CSV part file that has a header, rows in ``order``.

    ``small`` marks an input that is already one small partition; it is then coalesced
    instead of shuffled into one.
    """
    single = df.coalesce(1) if small else df.repartition(1)
    if order:
        single = single.sortWithinPartitions(*order)
    single.write.mode("overwrite").option("header", "true").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV parts that have a header, keeping the partitioning."""
    df.write.mode("overwrite").option("header", "true").csv(path)


def save_model(model, path: str) -> None:
    """Overwrite ``path`` with a fitted MLlib model."""
    model.write().overwrite().save(path)


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``, the place every executor can reach
    and that outlives any one of them; a machine-local temporary folder would not.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/tripscope-{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
        )
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, such as a table written in several parts."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return file_system.exists(hadoop_path) and file_system.getFileStatus(hadoop_path).isDirectory()


def remove_stored(spark: SparkSession, path: str) -> None:
    """Delete a folder this library stored earlier in the same run, such as a base table.

    Only for paths returned by ``shared_work_dir`` in this run; never for a user's path.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def materialize(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Run ``df`` once, store it as Parquet in the shared folder and read it back.

    This cuts the lineage: a lost executor later costs a re-read of the stored table, not
    a rerun of the scan and aggregation behind it. Unlike an un-persisted ``checkpoint()``,
    the plan runs once.
    """
    return materialize_at(df, shared_work_dir(df.sparkSession, purpose))


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """``materialize`` into a given fresh folder."""
    spark = df.sparkSession
    df.write.parquet(path)
    # The schema is given, so an empty result (no data files) reads back as empty.
    return spark.read.schema(df.schema).parquet(path)
