"""A Parquet table that takes upserts: rows are dealt to buckets by loan, and an upsert
writes new versions of the buckets that it changes.

Readers take the latest version of every bucket.  Nothing is deleted or overwritten: an
upsert that is repeated after a stop starts from the versions before it and writes the same
rows again, and one that changes nothing writes nothing.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

BUCKETS = 64


class BucketTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str = "loan_id", buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path, schema, key, buckets
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
            spark.createDataFrame([], schema).write.mode("append").parquet(path)

    def _rows(self, before: int | None = None) -> DataFrame:
        layout = StructType([*self.schema, StructField("_bucket", IntegerType()), StructField("_version", StringType())])
        rows = self.spark.read.schema(layout).parquet(self.path).where("_version is not null")
        if before is not None:
            rows = rows.where(F.col("_version") < f"{before:012d}")
        latest = rows.groupBy("_bucket").agg(F.max("_version").alias("_version"))
        return rows.join(F.broadcast(latest), ["_bucket", "_version"])  # one row per bucket

    def read(self) -> DataFrame:
        """The current rows."""
        return self._rows().select(self.schema.names)

    def upsert(self, changes: DataFrame, merge: Callable[[DataFrame], DataFrame], step: int | None = None) -> int:
        """Merge ``changes`` into the buckets they fall in; returns how many buckets changed.

        ``merge`` takes the old and new rows together and returns those that stay.  ``step``
        numbers the upsert (default: after all others); a repeated step replaces its own result.
        """
        if step is None:
            last = self._rows().agg(F.max("_version")).first()[0]
            step = int(last.split("-")[0]) + 1 if last else 0
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = [r[0] for r in changes.select(bucket).distinct().collect()]
        old = self._rows(before=step).where(F.col("_bucket").isin(touched)).select(self.schema.names)
        merged = merge(old.unionByName(changes.select(self.schema.names))).select(self.schema.names).withColumn("_bucket", bucket).persist()

        def sums(rows: DataFrame) -> dict:
            content = F.xxhash64(*self.schema.names).cast("decimal(38,0)")
            return {r["b"]: (r["n"], r["s"]) for r in rows.groupBy(bucket.alias("b")).agg(F.count("*").alias("n"), F.sum(content).alias("s")).collect()}

        before, after = sums(old), sums(merged)
        changed = [b for b in after if after[b] != before.get(b)]
        if changed:
            version = f"{step:012d}-{time.time_ns():020d}"
            (merged.where(F.col("_bucket").isin(changed)).withColumn("_version", F.lit(version)).repartition("_bucket")
             .write.mode("append").partitionBy("_bucket", "_version").parquet(self.path))
        merged.unpersist()
        return len(changed)
