"""Rank documents for queries by their words, reading impact-sorted lists no further than needed.

A document's score is the sum of what each query term adds to it: its impact.
Every task indexes its share of the documents as one list per term, sorted by
impact, and reads the lists of a query side by side from the top. What was
read gives a document's lower bound; adding the next impact of each list that
has not shown it yet gives its upper bound. Reading goes on until every
document that can still be among the best has equal bounds, so membership,
ties and scores are exact. The best of all tasks are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from silverline.llm.decontamination import words_of
from silverline.llm.support import durable
from silverline.sources.tables import read_table


class ImpactLists:
    """One list per term of (document, impact), greatest impact first."""

    def __init__(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int):
        order = np.lexsort((-impact, term))
        self.document, self.impact, self.documents = document[order], impact[order], documents
        self.terms, self.starts = np.unique(term[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(term))

    def best(self, terms: np.ndarray, k: int, least: int = 1, step: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """(document, score) of the ``k`` best with a score of ``least`` or more, and all that tie with the last."""
        chosen = np.isin(self.terms, terms)
        lists = [(self.document[a:b], self.impact[a:b]) for a, b in zip(self.starts[chosen], self.ends[chosen])]
        low, unseen, read = np.zeros(self.documents, np.int64), np.ones((len(lists), self.documents), bool), 0
        while True:
            high = np.zeros(self.documents, np.int64)
            for (document, impact), missing in zip(lists, unseen):
                part = document[read : read + step]
                low[part] += impact[read : read + step]
                missing[part] = False
                if read + step < len(document):
                    high += missing * impact[read + step]
            high += low
            read, step = read + step, 2 * step
            bar = max(least, int(np.partition(low, -k)[-k]) if len(low) >= k else 0)
            able = np.flatnonzero(high >= bar)
            if (high[able] == low[able]).all():
                return able, low[able]


@dataclass
class QueryBlock:
    """Terms numbered from 1, and the terms of each query."""

    numbers: dict[bytes, int]
    queries: list[np.ndarray]

    def counts(self, text: str | None) -> tuple[int, Counter]:
        """The number of terms in a text, and how often it has each term of the block."""
        words = words_of(text)
        return len(words), Counter(filter(None, map(self.numbers.get, words)))


@dataclass
class CorpusStatistics:
    """Documents with terms, all their terms, and the weight of each numbered term."""

    documents: int
    terms: int
    weights: np.ndarray

    def impact(self, term: np.ndarray, count: np.ndarray, size: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of ``size`` terms that has it ``count`` times."""
        length = 10 + 90 * size * self.documents // self.terms
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length))


def query_block(texts: list[str | None]) -> QueryBlock:
    numbers: dict[bytes, int] = {}
    return QueryBlock(numbers, [np.array(sorted({numbers.setdefault(w, len(numbers) + 1) for w in words_of(t)}), np.int64) for t in texts])


def corpus_statistics(texts: DataFrame, block: QueryBlock) -> CorpusStatistics:
    """Statistics over the one column of ``texts``; each task sends one row per term of the block."""
    shared = texts.sparkSession.sparkContext.broadcast(vars(block))

    def tallied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, holding, documents, terms = QueryBlock(**shared.value), Counter(), 0, 0
        for batch in batches:
            for text in batch.iloc[:, 0]:
                size, counts = known.counts(text)
                holding.update(counts.keys())
                documents, terms = documents + (size > 0), terms + size
        yield pd.DataFrame({"term": [-1, 0, *holding], "n": [documents, terms, *holding.values()]})

    found = {r.term: r.n for r in texts.mapInPandas(tallied, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents = found.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * found.get(t, 0) + 1))) for t in range(1, len(block.numbers) + 1)]
    return CorpusStatistics(documents, found.get(0, 0), np.array([0, *weights], np.int64))


def best_documents(docs: DataFrame, block: QueryBlock, statistics: CorpusStatistics, k: int, shard_postings: int = 1_000_000) -> DataFrame:
    """(query, id, score) of each task's ``k`` best documents for every query; ``docs`` has an identifier and a text.

    A task indexes ``shard_postings`` postings at a time. The scores reached
    so far are a floor for its later shards.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vars(block), vars(statistics)))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, whole = QueryBlock(**shared.value[0]), CorpusStatistics(**shared.value[1])
        best: list[list[tuple]] = [[] for _ in known.queries]
        ids, rows, terms, counts, sizes = [], [], [], [], []

        def search() -> None:
            size = np.repeat(np.array(sizes, np.int64), rows)
            document, term = np.repeat(np.arange(len(ids)), rows), np.array(terms, np.int64)
            lists = ImpactLists(document, term, whole.impact(term, np.array(counts, np.int64), size), len(ids))
            for query, wanted in enumerate(known.queries):
                least = -best[query][-1][0] if len(best[query]) == k else 1
                found = [(-score, ids[d] is None, ids[d]) for d, score in zip(*map(np.ndarray.tolist, lists.best(wanted, k, least)))]
                best[query] = sorted(best[query] + found)[:k]

        for batch in batches:
            kind = batch.schema.field(0).type
            for name, text in zip(*(column.to_pylist() for column in batch.columns)):
                size, held = known.counts(text)
                if held:
                    ids.append(name)
                    rows.append(len(held))
                    sizes.append(size)
                    terms += held.keys()
                    counts += held.values()
                if len(terms) >= shard_postings:
                    search()
                    ids, rows, terms, counts, sizes = [], [], [], [], []
        if ids:
            search()
        found = [(query, name, -score) for query, listed in enumerate(best) for score, _, name in listed]
        if found:
            columns = (pa.array(values, t) for values, t in zip(zip(*found), (pa.int32(), kind, pa.int64())))
            yield pa.RecordBatch.from_arrays(list(columns), ["query", "id", "score"])

    return docs.mapInArrow(ranked, f"query int, id {docs.dtypes[0][1]}, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     query_col: str = "item_id", query_text_col: str = "text", block_bytes: int = 8_000_000) -> DataFrame:
    """The ``k`` best documents of each query: ``query_col``, rank (from 1), ``id_col`` and score.

    Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z
    are lower-cased. Equal scores rank by identifier, NULL last. Documents
    that share no weighty term with a query are not listed, so a query may
    have fewer than ``k`` rows or none; NULL texts have no terms. Rows of
    ``docs`` that repeat an identifier are documents of their own; repeated
    rows of ``queries`` count once. Queries are searched in blocks of about
    ``block_bytes`` of text, one after the other, each in two passes over the
    documents, so what is sent to the tasks is bounded.
    """
    spark, docs = docs.sparkSession, docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    queries = queries.select(F.col(query_col).alias("name"), F.col(query_text_col).alias("text")).distinct()
    blocks = max(1, -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    first, found = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last()), None
    for number in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == number).collect()
        block = query_block([r.text for r in rows])
        best = best_documents(docs, block, corpus_statistics(docs.select("text"), block), k)
        best = best.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, r.name) for i, r in enumerate(rows)], f"query int, name {queries.dtypes[0][1]}")
        part = durable(best.join(F.broadcast(names), "query").select(F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score"))
        found = part if found is None else found.union(part)
    return found


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
