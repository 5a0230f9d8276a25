"""Delivered files kept as lines: copies of earlier files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprints(lines: DataFrame) -> DataFrame:
    """Per (FEED, FILE_NAME): line count and two position-aware content sums.

    Each line contributes 64-bit hashes of (LINE_NO, LINE); summing them as
    exact decimals is order-independent, so equal files give equal sums
    whatever the row order of the table.
    """
    h1 = F.xxhash64(F.col("LINE_NO"), F.col("LINE")).cast("decimal(20,0)")
    h2 = F.xxhash64(F.col("LINE"), F.lit("\u0001"), F.col("LINE_NO")).cast("decimal(20,0)")
    return lines.groupBy("FEED", "FILE_NAME").agg(
        F.count(F.lit(1)).alias("LINES"), F.sum(h1).alias("_H1"), F.sum(h2).alias("_H2")
    )


def copied_files(lines: DataFrame) -> DataFrame:
    """Files that repeat a file of the same feed with a smaller name, line for line.

    Files are grouped by fingerprint; each file is then compared line by
    line with the smallest-named file of its group, so the result is exact
    and no group is expanded into all its pairs.
    """
    fp = _fingerprints(lines)
    groups = ["FEED", "LINES", "_H1", "_H2"]
    first = fp.groupBy(*groups).agg(F.min("FILE_NAME").alias("COPY_OF"))
    candidates = fp.join(first, groups, "inner").where(F.col("FILE_NAME") != F.col("COPY_OF"))
    cand = candidates.select("FEED", "FILE_NAME", "COPY_OF", "LINES")
    mine = lines.select("FILE_NAME", "LINE_NO", "LINE").join(cand, "FILE_NAME", "inner")
    theirs = lines.select(
        F.col("FILE_NAME").alias("COPY_OF"), F.col("LINE_NO"), F.col("LINE").alias("_THEIR_LINE")
    )
    matched = (
        mine.join(theirs, ["COPY_OF", "LINE_NO"], "left")
        .groupBy("FILE_NAME", "COPY_OF", "LINES")
        .agg(F.count_if(F.col("LINE") == F.col("_THEIR_LINE")).alias("_EQUAL"))
    )
    return matched.where(F.col("_EQUAL") == F.col("LINES")).select("FILE_NAME", "COPY_OF", "LINES")


def drop_copied_files(lines: DataFrame, copies: DataFrame | None = None) -> DataFrame:
    """The lines of every file that is not a copy of an earlier file (``copies``, when already found)."""
    found = copied_files(lines) if copies is None else copies
    return lines.join(found.select("FILE_NAME"), "FILE_NAME", "left_anti")
