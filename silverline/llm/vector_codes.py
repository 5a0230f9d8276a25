"""Compress vectors to short codes: each part of a vector becomes the number of the nearest codebook entry.

Vectors are turned into integers, so that every distance, sum and tie is
exact. The nearest entry is sought in a geometric near-neighbour access tree:
split points keep the range of distances to each subtree's entries, and a
vector's own distances to the split points rule out whole subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.support import durable, spread_lookup
from silverline.sources.tables import read_table

#: Factors that make a rounded distance surely too small or too large.
DOWN, UP = 1 - 1e-15, 1 + 1e-15


def squared_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((points - point) ** 2).sum(axis=1)


class NeighbourTree:
    """A tree over some ``numbers`` of ``entries`` that finds the nearest; of equally near ones, the lowest number."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None, splits: int = 4):
        self.entries = entries
        numbers = np.arange(len(entries)) if numbers is None else numbers
        own, chosen = entries[numbers], [0]
        squared = [squared_distances(own, own[0])]
        while len(chosen) < min(splits, len(own)):  # split points lie far apart
            gap = np.min(squared, axis=0)
            gap[chosen] = -1
            chosen.append(int(gap.argmax()))
            squared.append(squared_distances(own, own[chosen[-1]]))
        self.splits, self.children = numbers[chosen], []
        distance, nearest = np.sqrt(squared), np.argmin(squared, axis=0)
        nearest[chosen] = -1
        for group in range(len(chosen)):
            members = nearest == group
            if members.any():
                ranges = distance[:, members]
                self.children.append((ranges.min(axis=1) * DOWN, ranges.max(axis=1) * UP, NeighbourTree(entries, numbers[members], splits)))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest entry, squared distance to it) of each point."""
        number, error = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        self._search(points, np.arange(len(points)), number, error)
        return number, error

    def _search(self, points: np.ndarray, rows: np.ndarray, number: np.ndarray, error: np.ndarray) -> None:
        gaps = []
        for split in self.splits:
            squared = squared_distances(points[rows], self.entries[split])
            better = (squared < error[rows]) | (squared == error[rows]) & (split < number[rows])
            number[rows[better]], error[rows[better]] = split, squared[better]
            gaps.append(np.sqrt(squared))
        for low, high, child in self.children:
            radius, able = np.sqrt(error[rows]) * UP, np.ones(len(rows), bool)
            for gap, least, most in zip(gaps, low, high):
                able &= (gap * DOWN - most <= radius) & (least - gap * UP <= radius)
            if able.any():
                child._search(points, rows[able], number, error)


def _by_part(vectors: pa.Array, books: np.ndarray) -> np.ndarray:
    """Integer vectors as an array of (part, vector, component)."""
    return vectors.flatten().to_numpy().reshape(len(vectors), len(books), -1 if len(vectors) else books.shape[2]).swapaxes(0, 1)


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def whole_vectors(vectors: DataFrame, vector: str, parts: int, scale: int) -> DataFrame:
    """Rows with a usable vector, its components as integers: ``scale`` times the number, rounded down.

    Raises ``ValueError`` if lengths differ, do not divide into ``parts``, or
    a squared distance could exceed 64 bits.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    kept = durable(vectors.where(usable(vector)).withColumn(vector, whole))
    largest = F.greatest(*[F.abs(f(vector).cast("double")) for f in (F.array_min, F.array_max)])
    least, most, reach = kept.agg(F.min(F.size(vector)), F.max(F.size(vector)), F.max(largest)).first()
    if least != most or (most or 0) % parts:
        raise ValueError(f"vectors of {least} to {most} components do not divide into {parts} equal parts")
    if reach is not None and 4 * reach**2 * most // parts >= 2**62:
        raise ValueError(f"a component of {reach / scale} is too large to code")
    return kept


def learn_codebooks(kept: DataFrame, id_col: str, vector: str, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component) of integer vectors, refined ``rounds`` times from the first vectors by identifier.

    Each task sends one sum per component of the codebooks, however many vectors it has.
    """
    first = kept.orderBy(F.col(id_col).asc_nulls_last(), vector).select(vector).limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        known = books

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees = [NeighbourTree(book) for book in known]
            total = np.zeros((*known.shape[:2], known.shape[2] + 1), np.int64)  # the last component counts
            for batch in batches:
                for part, points in enumerate(_by_part(batch.column(0), known)):
                    number, _ = trees[part].nearest(points)
                    np.add.at(total[part], number, np.column_stack((points, np.ones(len(points), np.int64))))
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

        sums = kept.select(vector).mapInArrow(summed, "cell long, total long")
        total = np.zeros(books.size + books.shape[0] * books.shape[1], object)
        for cell, n in sums.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
            total[cell] = int(n)
        total = total.reshape(*books.shape[:2], -1)
        used = total[..., -1] > 0
        books = books.copy()
        books[used] = total[used][:, :-1] // total[used][:, -1:]
    return books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def code_column(books: np.ndarray) -> Callable:
    """A column function: integer vector to a struct of ``code`` (two hex digits a part) and ``error`` (squared distances, summed)."""

    @F.arrow_udf("struct<code: string, error: long>")
    def coded(vectors: pa.Array) -> pa.Array:
        found = [NeighbourTree(book).nearest(points) for book, points in zip(books, _by_part(vectors, books))]
        numbers = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
        codes = [row.tobytes().hex() for row in numbers]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(sum(error for _, error in found))], ["code", "error"])

    return coded


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """One row per usable vector: ``id_col``, code, error, label_error and codebooks_sha256.

    Vectors that are NULL or hold NULL or non-finite components are left out;
    the others must have one length that divides into ``parts``. With fewer than ``entries``
    vectors the codebooks are smaller; up to 256 entries are possible.
    label_error sums the error over rows of the same label, those without
    label together. Repeated rows each get a row; other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    kept = whole_vectors(rows, "vector", parts, scale)
    books = learn_codebooks(kept, "id", "vector", parts, entries, rounds)
    coded = kept.withColumn("coded", code_column(books)("vector")).select("id", "coded.*", F.col("label").isNull().alias("unlabelled"), F.coalesce(F.col("label").cast("string"), F.lit("")).alias("label"))
    coded = durable(coded)
    total = coded.groupBy("unlabelled", "label").agg(F.sum("error").alias("label_error"))
    found = spread_lookup(coded, total, ["unlabelled", "label"], F.xxhash64("id", "code"))
    return found.select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every stored embedding."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))
