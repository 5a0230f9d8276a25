"""Helpers that lay claims out as a stream source: one folder per delivery, written in order."""

from __future__ import annotations

from pyspark.sql import functions as F

from silverline import paths


def claims_arrivals(spark, tables_dir):
    """(source folder, output folder, checkpoint folder) for a claims stream of ``tables_dir``."""
    claims = spark.read.parquet(f"{tables_dir}/claims.parquet")
    src = paths.fresh_dir(spark, "test-arrivals")
    for d in sorted(r[0] for r in claims.select("DELIVERY_DATE").distinct().collect()):
        claims.where(F.col("DELIVERY_DATE") == F.lit(d)).coalesce(1).write.mode("append").partitionBy(
            "DELIVERY_DATE"
        ).parquet(src)
    return src, paths.fresh_dir(spark, "test-out"), paths.fresh_dir(spark, "test-ckpt")
