"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from playmart.filesystem import make_temporary_folder, unique_name


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir`` that every executor can reach."""
    return f"{_prefix(spark, label)}-{unique_name()}"


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer size statistics for join planning. The table
    is written to a new directory that is retained until the application ends.
    """
    spark = df.sparkSession
    table_path = f"{make_temporary_folder(spark, _prefix(spark, label))}/rows"
    df.write.parquet(table_path, compression=compression)
    return spark.read.schema(df.schema).parquet(table_path)


def _prefix(spark: SparkSession, label: str) -> str:
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/playmart-{label}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return sc.getCheckpointDir()
