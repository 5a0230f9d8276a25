"""Cut a corpus into shards of near-equal bytes with a k-d tree over its metadata.

A node of the tree that is to hold several shards is cut in two at a
weighted median of its widest metadata dimension, the bytes as weights, until
every leaf is one shard. All nodes of a level are cut together: the bytes of a
node are summed up in bins of each dimension, and the bin that holds the median is
divided again until its bytes make no difference. What a task gets of a node is
bounded by the bins, not by the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from silverline.llm.support import durable, numbered, running_offsets, unused
from silverline.sources.tables import read_table

#: Bits of a coordinate, and of the tie-break below it.
COORDINATE, TIE = 20, 32
#: Bins of a node's dimension, and the part of a shard's bytes that a cut may be off.
BINS, EVEN = 1024, 1 / 2000


def _leaf(codes: np.ndarray, tree: dict[int, tuple[int, int]]) -> np.ndarray:
    """The node that each row has reached; node n has the children 2n and 2n + 1."""
    node = np.ones(len(codes), np.int64)
    last = max(tree, default=0)
    dims, cuts = np.full(last + 2, -1), np.zeros(last + 2, np.int64)
    for n, (dim, cut) in tree.items():
        dims[n], cuts[n] = dim, cut
    live = np.flatnonzero(dims[np.minimum(node, last + 1)] >= 0)
    while len(live):
        n = node[live]
        node[live] = 2 * n + (codes[live, dims[n]] > cuts[n])
        live = live[dims[np.minimum(node[live], last + 1)] >= 0]
    return node


class Search(NamedTuple):
    """Where a node's cut is sought: between two codes of a dimension, or of all (-1) at first."""

    dim: int = -1
    low: int = 0
    high: int = (1 << COORDINATE + TIE) - 1
    under: int = -1  # the greatest code below
    before: int = 0  # the bytes below
    goal: float = -1.0


def _binned(codes: np.ndarray, sizes: np.ndarray, node: np.ndarray, searches: dict[int, Search], bins: int, into: np.ndarray) -> None:
    """Add rows to ``into``: bytes, least and greatest code by dimension, node and bin."""
    nodes = np.array(sorted(searches))
    dims, low, high = np.array([searches[n][:3] for n in nodes.tolist()], np.int64).T
    at = np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)
    for dim in range(codes.shape[1]):
        value = codes[:, dim]
        use = (nodes[at] == node) & ((dims[at] == dim) | (dims[at] < 0)) & (value >= low[at]) & (value <= high[at])
        value, i = value[use], at[use]
        place = i * bins + (value - low[i]) * bins // (high[i] - low[i] + 1)
        np.add.at(into[0, dim], place, sizes[use])
        np.minimum.at(into[1, dim], place, value)
        np.maximum.at(into[2, dim], place, value)


def _narrowed(found: pd.DataFrame, search: Search, shards: int) -> tuple[Search, bool]:
    """The search within the bin that holds the goal; or, once that bin is small, the cut as ``under``, and True."""
    dim, goal = search.dim, search.goal
    if dim < 0:
        width = found.groupby("dim").agg(low=("low", "min"), high=("high", "max"))
        dim = int((width["high"] // (1 << TIE) - width["low"] // (1 << TIE)).idxmax())
    own = found[found["dim"] == dim].sort_values("low")
    so_far = search.before + own["weight"].cumsum().to_numpy()
    if goal < 0:
        goal = float(so_far[-1] * (shards // 2) / shards)
    at = min(int(np.searchsorted(so_far, goal)), len(own) - 1)
    low, high, weight = (int(own[c].iloc[at]) for c in ("low", "high", "weight"))
    under, before = (int(own["high"].iloc[at - 1]), int(so_far[at - 1])) if at else (search.under, search.before)
    if low < high and weight * shards > goal * EVEN:
        return Search(dim, low, high, under, before, goal), False
    nearer = under < 0 or abs(so_far[at] - goal) < abs(before - goal)
    return Search(dim, low, high, high if nearer else under, before, goal), True


def _search(rows: DataFrame, coded: Callable, tree: dict, searches: dict[int, Search], level: dict[int, int], dims: int, bins: int) -> list[Row]:
    """One step of all ``searches``: node, the fields of its next search, and done."""
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        into = np.zeros((3, dims, len(searches) * bins), np.int64)
        into[1], into[2] = np.iinfo(np.int64).max, -1
        for batch in batches:
            if len(batch):
                codes = coded(batch)
                _binned(codes, batch["size"].to_numpy(np.int64), _leaf(codes, tree), searches, bins, into)
        dim, place = np.nonzero(into[2] >= 0)
        weight, low, high = into[:, dim, place]
        yield pd.DataFrame({"node": np.array(sorted(searches))[place // bins], "dim": dim, "bin": place % bins, "weight": weight, "low": low, "high": high})

    def narrowed(found: pd.DataFrame) -> pd.DataFrame:
        node = int(found["node"].iloc[0])
        search, done = _narrowed(found, searches[node], level[node])
        return pd.DataFrame([(node, *search, done)], columns=["node", *Search._fields, "done"])

    sums = rows.select("size", "at", "tie").mapInPandas(summed, "node long, dim int, bin int, weight long, low long, high long")
    sums = sums.groupBy("node", "dim", "bin").agg(F.sum("weight").alias("weight"), F.min("low").alias("low"), F.max("high").alias("high"))
    return sums.groupBy("node").applyInPandas(narrowed, "node long, dim int, low long, high long, under long, before long, goal double, done boolean").collect()


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, id_col: str = "doc_id", text_col: str = "text",
              dimensions: tuple[str, ...] = ("source", "lang", "n_chars"), row_bytes: int = 16, points: int = 65536) -> DataFrame:
    """One row per row of ``docs``: row (its number), ``id_col``, size, text_crc32, shard and slot.

    Give the number of ``shards`` or the ``target_bytes`` of one. A size is
    the text's UTF-8 bytes and ``row_bytes``; NULL text has none. Numbers
    are placed by their logarithm and other values by a hash, NULL first, on
    a scale from 0 to 1 over the whole corpus. Rows that are equal in a
    dimension, and may be most of a node, are told apart by text and row
    number, so copies mostly lie together and no cut is uneven. Slots count
    the rows of a shard from 0. ``points`` bounds the bins of
    a level and dimension, of which a node has 16 at least; the driver holds the tree, two numbers per shard.
    """
    def place(name: str) -> Column:
        c = F.col(name)
        number = docs.schema[name].dataType.typeName() in ("byte", "short", "integer", "long", "float", "double") or docs.schema[name].dataType.typeName().startswith("decimal")
        return F.coalesce(F.log1p(F.greatest(c, F.lit(0)).cast("double")) / 64 if number else F.pmod(F.xxhash64(c.cast("string")), F.lit(1 << 20)) / float(1 << 20), F.lit(0.0))

    spark, text = docs.sparkSession, F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.array(*map(place, dimensions)).alias("at"),
    )
    rows = durable(rows.withColumn("tie", F.pmod(F.xxhash64("text_crc32"), F.lit(1 << 16)) * (1 << 16) + F.pmod(F.xxhash64("row"), F.lit(1 << 16))))
    spread = rows.agg(F.sum("size"), *[f(F.col("at")[i]) for i in range(len(dimensions)) for f in (F.min, F.max)]).first()
    total, low, high = spread[0] or 0, np.array(spread[1::2], float), np.array(spread[2::2], float)
    leaves = shards or max(1, math.ceil(total / target_bytes))
    scale = ((1 << COORDINATE) - 1) / np.where(high > low, high - low, 1)

    def coded(batch: pd.DataFrame) -> np.ndarray:
        at = (np.stack(batch["at"].to_numpy()) - low) * scale
        return (at.astype(np.int64) << TIE) + batch["tie"].to_numpy(np.int64)[:, None]

    tree: dict[int, tuple[int, int]] = {}
    wanted = {1: (0, leaves)}  # node: its first shard, and how many it holds

    while any(n > 1 for _, n in wanted.values()) and total:
        level = {node: n for node, (_, n) in wanted.items() if n > 1 and node not in tree}
        if not level:
            break
        bins = max(16, min(BINS, points // len(level)))
        searches, cuts = dict.fromkeys(level, Search()), {}
        while searches:
            found = {r.node: (Search(*r[1:7]), r.done) for r in _search(rows, coded, tree, searches, level, len(dimensions), bins)}
            cuts |= {node: search for node, (search, done) in found.items() if done}
            searches = {node: search for node, (search, done) in found.items() if not done}
        if not cuts:
            break
        for node, search in cuts.items():
            first, n = wanted[node]
            tree[node] = (search.dim, search.under)
            wanted[2 * node], wanted[2 * node + 1] = (first, n // 2), (first + n // 2, n - n // 2)
        for node in set(level) - set(cuts):  # no row reached it
            wanted[node] = (wanted[node][0], 1)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            node = _leaf(coded(batch), tree) if len(batch) else np.zeros(0, int)
            yield batch[["row", "id", "size", "text_crc32"]].assign(shard=[wanted[n][0] for n in node.tolist()])

    kind = docs.schema[id_col].dataType.simpleString()
    located = rows.mapInPandas(placed, f"row long, id {kind}, size long, text_crc32 long, shard int")
    return running_offsets(durable(located), "shard", F.lit(1), ["row"], "slot").withColumnRenamed("id", id_col)


def with_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with columns shard and slot, which replace columns of these names."""
    row = unused(docs, "_row")
    docs = numbered(docs.drop("shard", "slot"), row)
    placed = kd_shards(docs, shards=shards, id_col=row).select(row, "shard", "slot")
    return docs.join(placed.hint("merge"), row).drop(row)


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document with its place in shards of near-equal bytes."""
    placed = kd_shards(read_table(spark, tables_dir, "documents"), shards=shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
