"""Writers and the shared work location.

Jobs that publish tables write under a folder given by the caller or, when none
is given, under the session's checkpoint directory (``spark.checkpoint.dir``),
which on a cluster names shared storage.  When the session has none, the SQL
warehouse directory is used and registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, registering one under the warehouse if unset."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        wh = spark.conf.get("spark.sql.warehouse.dir")
        d = os.path.join(wh, "_loanscope_checkpoints")
        spark.sparkContext.setCheckpointDir(d)
    return str(d)


def work_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "loanscope", name, run_id or uuid.uuid4().hex)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Header CSV.  ``single_file`` is only for small result tables (one task writes it)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def lineage_cut(df: DataFrame, eager: bool = True) -> DataFrame:
    """Reliable checkpoint into the session's checkpoint directory (survives lost executors)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written as a table in the shared work folder and read back: compressed, and pruned by column."""
    return df.sparkSession.read.schema(df.schema).parquet(write_parquet(df, work_dir(df.sparkSession, name), mode="errorifexists"))
