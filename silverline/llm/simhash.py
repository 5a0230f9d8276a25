"""Near-duplicates by SimHash, found in BK-trees.

A text's fingerprint has a bit set where most of its shingles' hashes have it
set. Equal fingerprints are one entry from the start. Entries are dealt to
shards by pieces of their bits: two fingerprints that differ in at most k bits
agree in at least two of k + 2 pieces, so each pair within the distance meets
in some shard. Where very many agree in the same pieces, their other bits deal
them further. A shard keeps its entries in BK-trees, where a child hangs at
its distance from the parent, and a search follows only edges whose distance
is within the radius. Shards send on one link per entry, not all pairs.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.components import connected_components
from silverline.llm.support import durable, spread_lookup
from silverline.sources.tables import read_table

SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split() if isinstance(text, str) else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, total, n = [0, *ends], np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    ends = ends[min(shingle_words, len(words)) - 1 :]
    for i in range(0, n, 50_000):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s : e - 1], SEED) for s, e in zip(starts[i : min(n, i + 50_000)], ends[i : i + 50_000])], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: str, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return computed(text)


class BkForest:
    """BK-trees over distinct ``prints``, one for each value of ``group``; both sorted by group."""

    def __init__(self, prints: np.ndarray, group: np.ndarray):
        self.prints = prints
        begins = np.append(True, group[1:] != group[:-1])
        self.root = np.flatnonzero(begins)[np.cumsum(begins) - 1]
        edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        todo, parent = np.flatnonzero(~begins), self.root[~begins]
        while len(todo):
            edge = parent * 65 + np.bitwise_count(prints[todo] ^ prints[parent])
            taken, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(todo[first])
            parent = todo[first][which]
            rest = parent != todo
            todo, parent = todo[rest], parent[rest]
        edges, children = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def within(self, entries: np.ndarray, radius: int):
        """Yield (entry, other entry of its tree within ``radius``) arrays, level by level."""
        query, node = entries, self.root[entries]
        while len(query):
            distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
            near = (distance <= radius) & (query != node)
            yield query[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), side="right") - low
            query = np.repeat(query, count)
            node = self.children[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(query))]


def _links(shard: pd.DataFrame, radius: int, block: int = 4096) -> pd.DataFrame:
    """One link from each fingerprint to the least entry it is connected to within its shard's trees."""
    shard = shard.sort_values(["piece", "bits", "print"])
    prints = shard["print"].to_numpy(np.int64)
    group = np.unique(shard[["piece", "bits"]].to_numpy(np.int64), axis=0, return_inverse=True)[1].ravel()
    forest, label = BkForest(prints.view(np.uint64), group), np.arange(len(prints))
    for i in range(0, len(prints), block):
        for a, b in forest.within(np.arange(i, min(i + block, len(prints))), radius):
            while (apart := label[a] != label[b]).any():
                a, b = a[apart], b[apart]
                np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
                while (label != label[label]).any():
                    label = label[label]
    linked = label != np.arange(len(label))
    return pd.DataFrame({"u": prints[linked], "v": prints[label[linked]]})


def _pair_masks(bits: list[int], pieces: int) -> list[int]:
    """A mask, as a signed number, for each two of ``pieces`` equal pieces of the bit positions ``bits``."""
    cuts = [len(bits) * i // pieces for i in range(pieces + 1)]
    masks = [sum(1 << b for b in bits[i:j] + bits[k:m]) for (i, j), (k, m) in combinations(zip(cuts, cuts[1:]), 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def dealt_fingerprints(prints: DataFrame, max_bits: int, bucket_rows: int = 50_000) -> DataFrame:
    """(print, piece, bits): the buckets of every fingerprint, so that each two within ``max_bits`` share one.

    A bucket holds fingerprints that agree in two pieces. One of more than
    ``bucket_rows`` is dealt again by pieces of its other bits, by the same
    rule, so no pair is lost. At 2 bits that leaves 16 bits free, so no bucket
    holds more than 65,536 fingerprints, however alike the texts are.
    """
    pieces = max_bits + 2
    masks = _pair_masks(list(range(64)), pieces)
    dealt = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("piece", "bits"))
    large = durable(dealt.groupBy("piece", "bits").count().where(F.col("count") > bucket_rows).select("piece", "bits", F.lit(True).alias("large")))
    if large.isEmpty():
        return dealt
    others = [_pair_masks([b for b in range(64) if not m >> b & 1], pieces) for m in masks]
    finer = F.array(*[F.array(*[F.lit(m | o) for o in rest]) for m, rest in zip(masks, others)])
    dealt = durable(spread_lookup(dealt, large, ["piece", "bits"], F.xxhash64("print")))
    again = dealt.where("large").select("print", "piece", F.posexplode(finer[F.col("piece")]).alias("part", "mask"))
    again = again.select("print", ((F.col("piece") + 1) * len(masks) + F.col("part")).alias("piece"), F.col("print").bitwiseAND(F.col("mask")).alias("bits"))
    return dealt.where("large IS NULL").select("print", "piece", "bits").union(again)


def linked_fingerprints(prints: DataFrame, max_bits: int, shard_rows: int = 50_000) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints ``print`` which differ in ``max_bits`` bits or fewer."""
    dealt = dealt_fingerprints(prints, max_bits, shard_rows)
    shards = dealt.count() // shard_rows + 1
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("piece", "bits"), F.lit(shards)))

    def links(shard: pd.DataFrame) -> pd.DataFrame:
        return _links(shard, max_bits)

    return dealt.groupBy("shard").applyInPandas(links, "u long, v long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, fingerprint (16 hex digits) and component_id.

    Texts whose fingerprints differ in ``max_bits`` bits or fewer are linked;
    component_id is the least identifier reachable over links. A text shorter
    than a shingle is one shingle; NULL and empty texts have fingerprint
    zero and link like others. NULL identifiers are never the least unless
    alone. Repeated rows each get a row; other columns are ignored.
    """
    rows = durable(docs.select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle_words).alias("print")))
    prints = durable(rows.groupBy("print").agg(F.min("id").alias("least")))
    roots = connected_components(linked_fingerprints(prints, max_bits)).withColumnRenamed("node", "print")
    found = durable(prints.join(roots.hint("merge"), "print", "left").withColumn("root", F.coalesce("root", "print")))
    least = found.groupBy("root").agg(F.min("least").alias("component_id"))
    found = spread_lookup(found.select("print", "root"), least, ["root"], F.xxhash64("print"))
    return spread_lookup(rows, found.select("print", "component_id"), ["print"], F.xxhash64("id")).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the near-duplicates' group it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
