"""Writers: overwrite, write-once snapshots, and atomic replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame


class SnapshotExists(RuntimeError):
    """The snapshot target already exists; it is left untouched."""


def write_overwrite(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write Parquet, replacing whatever is at ``path``."""
    if partitions:
        df = df.repartition(partitions)
    df.write.mode("overwrite").parquet(path)


def path_exists(df_or_spark, path: str) -> bool:
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_snapshot(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write once: fail without change when ``path`` already exists."""
    if path_exists(df, path):
        raise SnapshotExists(f"snapshot already exists: {path}")
    if files:
        df = df.repartition(files)
    df.write.mode("errorifexists").parquet(path)
