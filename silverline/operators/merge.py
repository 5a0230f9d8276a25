"""Target tables: open or create, insert-only merge, append, overwrite, clustered write.

Targets are addressed by path and stored in any table format that Spark can
read and append to by path, Parquet unless another is named. Not every format
has a MERGE statement, so the insert-only merge is written as
what it computes: the batch rows whose key the target lacks (a left anti
join on the key columns) appended to the target. Spark reads the target's
file listing when the plan is built, so appending to the folder being read
is safe. One writer per target at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silverline import paths
from silverline.operators.conform import conform_to_schema


# Rows per file of a clustered write: a range holding one very common key is cut into
# consecutive files of this size instead of one oversized file.
ROWS_PER_CLUSTERED_FILE = 1_000_000


# Hidden folder of a target that ordered loads publish batches to; each batch is a folder of its own beside it.
LOADS = "_loads"


# Table formats whose tables are plain folders of files, so that moving files in adds their rows.
FILE_FORMATS = ("parquet", "orc")


class TargetIsInputError(RuntimeError):
    """Raised when a job would overwrite a table it also reads."""


def read_target(spark: SparkSession, path: str, table_format: str = "parquet") -> DataFrame:
    """Read the table at ``path``, with the folders of all batches that ordered loads have published in it."""
    reader = spark.read.format(table_format)
    if LOADS in paths.list_names(spark, path):
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path)


def open_or_create(spark: SparkSession, path: str, schema: StructType, table_format: str = "parquet") -> DataFrame:
    """Read the table at ``path``; create it empty with ``schema`` when nothing is stored there.

    A missing location or an empty folder counts as nothing stored. An
    existing table is never replaced and its own schema wins.
    """
    if not paths.has_data_files(spark, path):
        spark.createDataFrame([], schema).write.format(table_format).mode("append").save(path)
    return read_target(spark, path, table_format)


def new_key_rows(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key equals no target row's key; the rows a merge inserts.

    Keys compare with plain equality, so a row with a NULL key part is always
    kept. Batch repeats are kept and the batch's columns come out unchanged.
    Only the key columns of the target are read.
    """
    if not keys:
        raise ValueError("an insert-only merge needs at least one key column")
    tkeys = target.select(*[F.col(k) for k in keys])
    b = batch.alias("_batch")
    t = tkeys.alias("_target")
    cond = None
    for k in keys:
        c = F.col(f"_batch.{k}") == F.col(f"_target.{k}")
        cond = c if cond is None else cond & c
    return b.join(t, cond, "left_anti").select(*[F.col(f"_batch.`{c}`").alias(c) for c in batch.columns])


@dataclass
class WriteResult:
    """What a write to a target did."""

    path: str
    rows_written: int
    replaced: str | None = None


def append_counted(
    df: DataFrame, path: str, label: str, rows_per_file: int | None = None, table_format: str = "parquet"
) -> int:
    """Append ``df`` to the table at ``path``; the number of rows, counted by the write itself."""
    obs = Observation(label)
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(table_format).mode("append")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.save(path)
    return int(obs.get.get("rows", 0) or 0)


def merge_insert_only(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    schema: StructType,
    cluster_by: Sequence[str] = (),
    table_format: str = "parquet",
) -> WriteResult:
    """Insert the batch rows whose ``keys`` the target at ``path`` lacks.

    The target is created empty and typed when missing. The batch is
    conformed to the target's schema (by name, with casts). Matched rows are
    dropped even when other columns differ; target rows never change. The
    number of rows inserted comes from the write itself, so the batch is
    evaluated once. With ``cluster_by`` the inserted rows are written
    range-partitioned and sorted by those columns (see ``write_clustered``).
    """
    target = open_or_create(spark, path, schema, table_format)
    conformed = conform_to_schema(batch, target.schema)
    inserts = new_key_rows(conformed, target, keys)
    rows_per_file = None
    if cluster_by:
        inserts, rows_per_file = clustered(inserts, cluster_by), ROWS_PER_CLUSTERED_FILE
    return WriteResult(path, append_counted(inserts, path, "merge_insert_only", rows_per_file, table_format))


def write_append(
    spark: SparkSession, batch: DataFrame, path: str, schema: StructType, table_format: str = "parquet"
) -> WriteResult:
    """Append every batch row to the target, with no key check."""
    target = open_or_create(spark, path, schema, table_format)
    rows = conform_to_schema(batch, target.schema)
    return WriteResult(path, append_counted(rows, path, "write_append", table_format=table_format))


def _reads_path(df: DataFrame, path: str) -> bool:
    root = paths.qualified(df.sparkSession, path)
    return any(paths.qualified(df.sparkSession, unquote(f)).startswith(root + "/") for f in df.inputFiles())


def write_overwrite(
    spark: SparkSession, batch: DataFrame, path: str, schema: StructType, table_format: str = "parquet"
) -> WriteResult:
    """Replace the target's rows with the batch.

    The batch is written beside the target first, then the two change places,
    so readers find the old rows until all new ones are there, and a failure
    leaves the old ones in place. They stay readable at the result's
    ``replaced`` until the caller removes them. A batch that reads the target
    itself is refused, as its input would move away under it. Formats other
    than plain folders of files replace their rows by their own means.
    """
    if _reads_path(batch, path):
        raise TargetIsInputError(f"refusing to overwrite {path}: the batch reads it")
    conformed = conform_to_schema(batch, schema)
    obs = Observation("write_overwrite")
    observed = conformed.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(table_format)
    if table_format not in FILE_FORMATS:
        observed.mode("overwrite").save(path)
        return WriteResult(path, int(obs.get.get("rows", 0) or 0))
    token = uuid.uuid4().hex[:12]
    staged, replaced = (f"{path.rstrip('/')}.{label}-{token}" for label in ("new", "replaced"))
    try:
        observed.save(staged)
    except Exception:
        paths.remove_own(spark, staged)
        raise
    there = paths.exists(spark, path)
    if there:
        paths.move(spark, path, replaced)
    try:
        paths.move(spark, staged, path)
    except Exception as exc:
        exc.add_note(f"all rows of the batch are kept in {staged}")
        if there:
            paths.move(spark, replaced, path)
        raise
    return WriteResult(path, int(obs.get.get("rows", 0) or 0), replaced if there else None)


def clustered(df: DataFrame, cluster_by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted within partitions by ``cluster_by`` (NULLs first)."""
    cols = [F.col(c).asc_nulls_first() for c in cluster_by]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)


def write_clustered(
    df: DataFrame,
    path: str,
    cluster_by: Sequence[str],
    partitions: int | None = None,
    mode: str = "append",
    rows_per_file: int | None = ROWS_PER_CLUSTERED_FILE,
) -> None:
    """Write ``df`` laid out by ``cluster_by``: range-partitioned across files, sorted within.

    Rows with equal cluster values land in one range, so the key ranges of
    different files do not overlap and Parquet min/max statistics let
    readers skip files and row groups by key. Strings order by bytes and
    NULLs come first. ``rows_per_file`` caps the rows per file; a sorted
    partition is then cut into consecutive files, which keeps the law.
    """
    writer = clustered(df, cluster_by, partitions).write.mode(mode)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(path)
