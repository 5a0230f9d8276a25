"""Mix the sources of a corpus to target weights.

The words of each source, document after document, are packed into blocks of
a fixed length. The mix is a number of output shards of as many slots each. A
shard draws from a multinomial how many of its slots each source fills. The
k-th slot of a source takes the block that a pseudorandom permutation of the
source's blocks gives for k; every pass over the source has a permutation of
its own. Slots and blocks meet in a join by block number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from silverline.llm.permutation import permuted, scramble
from silverline.llm.support import SPACE, WORD, durable, numbered, running_offsets, unused
from silverline.sources.tables import read_table


@dataclass(frozen=True)
class Mix:
    """``sizes``: a row per document; ``pieces``: the runs of words the mix takes from documents, by shard and slot."""

    sizes: DataFrame
    pieces: DataFrame


def source_targets(sizes: np.ndarray, weights: np.ndarray, total: float, repeats: float) -> np.ndarray:
    """Share ``total`` by weight; what exceeds ``repeats`` times a source's size goes to the others by weight."""
    targets, open_ = np.zeros(len(sizes)), sizes > 0
    while open_.any():
        share = (total - targets[~open_].sum()) * weights / weights[open_].sum()
        full = open_ & (share >= repeats * sizes)
        targets[open_] = share[open_]
        if not full.any():
            break
        targets[full] = repeats * sizes[full]
        open_ &= ~full
    return targets


def _last_slots(words: np.ndarray, sizes: np.ndarray, blocks: np.ndarray, block_words: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slots, words of the last one) with which each source gives exactly ``words`` words."""
    whole, rest = words // np.maximum(sizes, 1), words % np.maximum(sizes, 1)
    short = blocks * block_words - sizes  # words that the last block of a source lacks
    at = permuted(np.maximum(blocks - 1, 0), np.maximum(blocks, 1), scramble(keys + whole.astype(np.uint64)), inverse=True)
    slots = -(-rest // block_words)
    after = at < slots  # the short block is among those taken
    slots = np.where(after, -(-(rest + short) // block_words), slots)
    last = rest - ((slots - 1) * block_words - np.where(at < slots - 1, short, 0))
    return whole * blocks + slots, np.where(rest > 0, last, block_words)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = (5, 2, 1),
                share: float = 1.5, repeats: float = 2.0, block_words: int = 1024, shard_blocks: int = 4096, seed: int = 1, order_cols: tuple[str, ...] | None = None) -> Mix:
    """Draw ``share`` times the corpus's words from its sources by weight.

    ``weights`` repeat over the sources in code-point order, NULL last. No
    source gives more than ``repeats`` times its words. ``sizes`` has a row
    per row of ``docs``: row (its number), ``id_col``, size, source_size and
    target. ``pieces`` has row, shard, slot, pass, first_word and words.
    Documents without words, NULL text included, are in no piece; repeated
    rows are documents of their own. Documents are packed in an order hashed
    from ``order_cols`` (by default ``id_col`` and ``text_col``), so reruns
    agree however the rows are spread over files and tasks. The driver holds
    one row per source.
    """
    spark = docs.sparkSession
    rows = durable(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(*(order_cols or (id_col, text_col))).alias("mark"),
        )
    )
    sources = sorted(rows.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r.source is None, r.source or ""))
    if not sources:
        sources = [("none", 0)]
    sizes = np.array([r[1] for r in sources], np.int64)
    targets = source_targets(sizes, np.resize(np.array(weights, float), len(sizes)), share * sizes.sum(), repeats)
    known = spark.createDataFrame(
        [(i, r[0], int(r[1]), float(t)) for i, (r, t) in enumerate(zip(sources, targets))],
        f"number int, source {docs.schema[source_col].dataType.simpleString()}, source_size long, target double",
    )
    rows = rows.join(F.broadcast(known), rows["source"].eqNullSafe(known["source"])).select("row", "id", "size", "mark", "number", "source_size", "target")

    blocks = -(-sizes // block_words)
    keys = scramble(np.arange(len(sizes), dtype=np.uint64) + np.uint64(seed << 32))
    wanted, last_words = _last_slots(np.floor(targets).astype(np.int64), sizes, blocks, block_words, keys)
    slots = int(wanted.sum())
    shards = math.ceil(slots / shard_blocks)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                count = min(shard_blocks, slots - shard * shard_blocks)
                drawn = np.random.default_rng([seed, shard]).multinomial(count, wanted / slots)
                yield pd.DataFrame({"shard": shard, "number": np.arange(len(drawn)), "drawn": drawn, "in_shard": np.cumsum(drawn) - drawn})

    draws = spark.range(shards).mapInPandas(draw, "shard long, number int, drawn long, in_shard long").where("drawn > 0")
    before = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    draws = durable(draws.withColumn("first", F.coalesce(F.sum("drawn").over(before), F.lit(0))))
    drawn = np.zeros(len(sizes), np.int64)
    for r in draws.groupBy("number").agg(F.sum("drawn").alias("drawn")).collect():
        drawn[r.number] = r.drawn
    # the draws miss the wanted totals by chance: slots of a source beyond its total go to sources still short of theirs
    over, under = np.cumsum(np.maximum(drawn - wanted, 0)), np.cumsum(np.maximum(wanted - drawn, 0))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number, k = batch["number"].to_numpy(np.int64), batch["k"].to_numpy(np.int64)
            extra = np.flatnonzero(k >= wanted[number])
            if len(extra):
                n = number[extra]
                place = over[n] - np.maximum(drawn[n] - wanted[n], 0) + k[extra] - wanted[n]
                to = np.searchsorted(under, place, side="right")
                number[extra], k[extra] = to, drawn[to] + place - (under[to] - (wanted[to] - drawn[to]))
            turn = k // blocks[number]
            block = permuted(k % blocks[number], blocks[number], scramble(keys[number] + turn.astype(np.uint64)))
            shard = batch["shard"].to_numpy(np.int64)
            slot = permuted(batch["place"], np.minimum(shard_blocks, slots - shard * shard_blocks), scramble(shard + seed))
            cut = np.where(k == wanted[number] - 1, last_words[number], block_words)
            yield pd.DataFrame({"shard": shard, "slot": slot, "number": number, "pass": turn, "block": block, "cut": cut})

    each = draws.select("shard", "number", F.posexplode(F.sequence("first", F.col("first") + F.col("drawn") - 1)).alias("i", "k"), "in_shard")
    filled = each.select("shard", "number", "k", (F.col("in_shard") + F.col("i")).alias("place")).mapInPandas(
        fill, "shard long, slot long, number int, pass long, block long, cut long"
    )
    packed = running_offsets(rows.where("size > 0"), "number", F.col("size"), ["mark", "row"], "offset")
    packed = packed.withColumn("block", F.explode(F.sequence(F.floor(F.col("offset") / block_words), F.floor((F.col("offset") + F.col("size") - 1) / block_words))))
    start = F.greatest(F.col("offset"), F.col("block") * block_words)
    taken = F.least(F.col("offset") + F.col("size"), F.col("block") * block_words + F.col("cut")) - start
    pieces = packed.join(filled.hint("merge"), ["number", "block"]).select("row", "shard", "slot", "pass", (start - F.col("offset")).alias("first_word"), taken.alias("words"))
    return Mix(rows.select("row", F.col("id").alias(id_col), "size", "source_size", "target"), pieces.where("words > 0"))


def words_between(text: str, first: int, words: int) -> str:
    """The text from its word number ``first`` on, ``words`` words with what stands between them."""
    data = text.encode("utf-8", "replace")
    edges = np.flatnonzero(np.diff(np.concatenate(([True], SPACE[np.frombuffer(data, np.uint8)], [True]))))
    return data[edges[2 * first] : edges[2 * (first + words) - 1]].decode("utf-8")


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix as rows like those of ``docs``, with their columns.

    Each pass over a source gives one row for every unbroken run of a
    document's words in the mix; a document taken whole keeps its text as it
    is. A column n_chars, if any, is counted anew. Options are those of ``mix_sources``.
    """
    row, run = unused(docs, "_row"), unused(docs, "_run")
    docs = numbered(docs, row)
    mix = mix_sources(docs, id_col=row, text_col=text_col, order_cols=(id_col, text_col), **options)
    pieces = mix.pieces.join(mix.sizes.select("row", F.col(row).alias("key"), "size").hint("merge"), "row")
    # pieces that follow each other in a document are one run
    order = Window.partitionBy("row", "pass").orderBy("first_word")
    broken = F.coalesce(F.lag(F.col("first_word") + F.col("words")).over(order) != F.col("first_word"), F.lit(True))
    runs = pieces.withColumn("broken", broken.cast("int")).withColumn("run", F.sum("broken").over(order)).groupBy("row", "key", "pass", "run")
    runs = runs.agg(F.min("first_word").alias("first"), F.sum("words").alias("words"), F.max("size").alias("size"))
    runs = runs.select(F.col("key").alias(row), F.struct("first", "words", "size").alias(run))

    @F.pandas_udf("string")
    def cut(text: pd.Series, first: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([words_between(*x) for x in zip(text, first, words)])

    first, words, size = (F.col(run)[name] for name in ("first", "words", "size"))
    part = F.when(words == size, F.col(text_col)).otherwise(cut(F.col(text_col), first, words))
    mixed = docs.join(runs.hint("merge"), row).withColumn(text_col, part)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType))
    return mixed.drop(row, run)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that a mix of all sources takes from it, repeats counted."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    taken = mix.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return mix.sizes.join(taken.hint("merge"), "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
