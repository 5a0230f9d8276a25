"""Tables laid out so that a filter on any one of several columns skips most files.

Sorting by one column after the other helps filters on the first only. Here
the rows are cut in two at a median of one column, each half at a median of
the next column, and so on until there is a cell for each file. A file then
covers a small range of every column. The medians come from a sample of
bounded size; rows with a very common value are told apart by a hash, so such a
value fills several files of equal size instead of one large one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sampled rows per file; with so many, no file gets much more than its share.
SAMPLE_PER_FILE = 250

CELL, TIE = "_CELL", "_TIE"


def _place(row: Sequence, dim: int) -> tuple:
    """Where a sampled row stands in a column: NULL first, text by bytes, ties by the row's hash."""
    value = row[dim]
    return (value is not None, value.encode("utf-8") if isinstance(value, str) else value or 0, row[-1])


def _cell(sample: list, columns: Sequence[str], files: int, first: int, cuts: tuple[int, ...]) -> Column:
    """The number of a row's cell, as comparisons with the medians of ``sample``; ``cuts`` counts those made per column."""
    # the column cut least often so far, of those that still differ
    differing = [d for d in range(len(columns)) if len({r[d] for r in sample}) > 1]
    if files == 1 or not sample:
        return F.lit(first)
    dim = min(differing or range(len(columns)), key=lambda d: (cuts[d], d))
    sample = sorted(sample, key=lambda r: _place(r, dim))
    left = files // 2
    middle = len(sample) * left // files
    value, tie = sample[middle][dim], sample[middle][-1]
    column, before = F.col(f"`{columns[dim]}`"), F.col(TIE) < F.lit(tie)
    below = column.isNull() & before if value is None else column.isNull() | (column < F.lit(value)) | (column == F.lit(value)) & before
    cuts = tuple(n + (d == dim) for d, n in enumerate(cuts))
    return F.when(below, _cell(sample[:middle], columns, left, first, cuts)).otherwise(
        _cell(sample[middle:], columns, files - left, first + left, cuts)
    )


def evenly_clustered(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """``df`` in ``files`` partitions of near-equal rows, each a small range of every one of ``columns``.

    ``df`` is read three times (counted, sampled, written), so it should be stored or cheap.
    """
    if files < 1 or not columns:
        raise ValueError("a layout needs at least one file and one column")
    keyed = df.withColumn(TIE, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    share = min(1.0, SAMPLE_PER_FILE * files / max(1, df.count()))
    sample = keyed.select(*[F.col(f"`{c}`") for c in columns], TIE).sample(share, seed=1).collect()
    cell = _cell(sample, columns, files, 0, (0,) * len(columns))
    return keyed.withColumn(CELL, cell).repartitionById(files, CELL).drop(CELL, TIE)
