"""Exact de-duplication by a tree-merge of digest runs.

Every row is reduced to a 64-bit digest of its text, a SHA-256 that verifies
it, and its identifier. Rows start in runs. In each round, groups of
``fan_in`` runs are merged: rows whose digest, SHA-256 and length all agree
become one, which keeps the best identifier and the number of rows behind
it. Spark merges by sorting on the digest, so each round is a multiway merge
of sorted runs. A text that holds a third of all rows is thus reduced run by
run, and at most ``fan_in`` rows of it meet in a task after the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.support import durable, shuffle_partitions
from silverline.sources.tables import read_table

KEY = ["digest", "text_sha256", "length"]


def merge_runs(rows: DataFrame, runs: int, fan_in: int) -> tuple[DataFrame, DataFrame]:
    """(the first merge, by run; the last, over all runs) of ``rows`` with KEY, ``run``, ``best`` and ``members``."""
    merged = first = rows.groupBy(*KEY, "run").agg(F.max("best").alias("best"), F.sum("members").alias("members"))
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy(*KEY, "run")
            .agg(F.max("best").alias("best"), F.sum("members").alias("members"))
        )
    return first, merged.drop("run")


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", fan_in: int = 16) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the ``keep`` ("smallest" or "largest")
    identifier stays. NULL text counts as empty. A NULL identifier stays only
    where its group has no other. Of rows repeated with text and identifier,
    exactly one stays. Other columns are ignored, whatever their names.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is smallest or largest, not {keep!r}")
    runs = max(fan_in, shuffle_partitions(docs.sparkSession))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = durable(
        docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), text.alias("text")).select(
            "id",
            "row",
            F.xxhash64("text").alias("digest"),
            F.sha2("text", 256).alias("text_sha256"),
            F.octet_length("text").alias("length"),
            F.pmod(F.xxhash64("row"), F.lit(runs)).cast("int").alias("run"),
        )
    )
    rank = F.col("id") if keep == "largest" else -F.col("id")
    first, last = merge_runs(rows.select(*KEY, "run", F.struct(rank.alias("rank"), "row", "id").alias("best"), F.lit(1).alias("members")), runs, fan_in)
    # the way back down: the result goes to each run that held the text, then to the run's rows
    to_runs = first.select(*KEY, "run").join(last.hint("merge"), KEY)
    return rows.join(to_runs.hint("merge"), [*KEY, "run"]).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        F.col("members").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text: the one with the largest doc_id."""
    return equal_texts(read_table(spark, tables_dir, "documents"), keep="largest")
