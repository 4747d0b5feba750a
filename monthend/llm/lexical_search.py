"""Ranks documents for text queries by term impacts, with the Best Position Algorithm.

A term's impact on a document grows with its occurrences there, and falls with the
document's length and with the number of documents that hold the term.  Documents
are read in shards.  For each query term, a shard lists its documents by falling
impact.  A query reads its lists from the top and looks each document it meets up in
all of them.  That also marks places further down as seen.  A document not met yet
can't stand above the first unseen place of any list, so the impacts at these places
bound its score.  Once the bound is below the k-th best score, the shard is done.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthend.llm.components import sent, written
from monthend.llm.shingles import byte_values, chunks, text_buffers, word_hashes

BEST = 20
#: Query terms that one scan of the documents looks for.
TERMS_AT_ONCE = 1 << 20
#: Entries in the lists of one shard.
SHARD_ENTRIES = 1 << 21
#: Places read from each list in the first step; each step reads twice as many as the last.
FIRST_STEP = 64

#: Terms hold digits, letters and all characters beyond ASCII.
_VALUES = byte_values(i for i in range(128) if not chr(i).isalnum())


def term_counts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(index of the text, term, occurrences) of some texts after another; terms are 64-bit hashes."""
    data, offsets = text_buffers(column)
    for low, high in chunks(offsets):
        terms, bounds = word_hashes(data, offsets[low : high + 1], _VALUES)
        owner = np.repeat(np.arange(low, high), np.diff(bounds))
        order = np.lexsort((terms, owner))
        owner, terms = owner[order], terms[order]
        starts = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])])) if len(terms) else order
        yield owner[starts], terms[starts], np.diff(np.append(starts, len(terms)))


def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, term, times) of the query texts."""
    for batch in batches:
        for owner, terms, times in term_counts(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(owner)), pa.array(terms.view(np.int64)), pa.array(times.astype(np.int64))],
                names=["item", "term", "times"],
            )


def matches(vocabulary: Broadcast[np.ndarray]):
    """Per document its number of terms, and the query terms it holds with their occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            sizes, owners, found, counts = np.zeros(len(batch), np.int64), [], [], []
            for owner, terms, times in term_counts(batch.column("text")):
                np.add.at(sizes, owner, times)
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                hit = known[at] == terms
                owners.append(owner[hit])
                found.append(at[hit])
                counts.append(times[hit])
            ends = np.cumsum(np.bincount(np.concatenate([[], *owners]).astype(np.int64), minlength=len(batch)))
            ends = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([[], *x]).astype(np.int32))) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), *lists], names=["doc_id", "n", "terms", "times"])

    return run


@dataclass(frozen=True)
class Queries:
    """Weight of each term, the collection's size, and per query its terms with their repeats."""

    weights: np.ndarray
    n_docs: int
    n_terms: int
    items: list[tuple[int, np.ndarray, np.ndarray]]


class Shard:
    """Impact lists of some documents: each term's documents by id for lookups, and by falling impact."""

    def __init__(self, queries: Queries, ids: np.ndarray, sizes: np.ndarray, owner: np.ndarray, terms: np.ndarray, times: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[by_id] = np.arange(len(ids))
        self.ids = ids[by_id]
        length = 100 - 25 + 25 * sizes * queries.n_docs // queries.n_terms
        impact = queries.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length[owner]))
        doc = place[owner]
        order = np.lexsort((doc, terms))
        self.docs, self.impacts = doc[order], impact[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(queries.weights) + 1))
        self.ranked = np.lexsort((-self.impacts, terms[order]))  # from a place in a list by impact to the one by document
        self.rank = np.empty(len(order), np.int64)
        self.rank[self.ranked] = np.arange(len(order))

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best documents for a query, by falling score, then by id."""
        lists = [(self.starts[t], self.starts[t + 1], r) for t, r in zip(terms.tolist(), repeats.tolist(), strict=True)]
        lists = [(low, high, r) for low, high, r in lists if low < high]
        seen = [np.zeros(high - low, bool) for low, high, _ in lists]
        first = [0] * len(lists)  # the first unseen place of each list
        met = np.zeros(len(self.ids), bool)
        top, scores, step = np.zeros(0, np.int64), np.zeros(0, np.int64), FIRST_STEP
        while any(f < len(s) for f, s in zip(first, seen, strict=True)):
            read = [self.docs[self.ranked[low + f : min(low + f + step, high)]] for f, (low, high, _) in zip(first, lists, strict=True)]
            docs = np.unique(np.concatenate(read))
            docs = docs[~met[docs]]
            met[docs] = True
            total, bound = np.zeros(len(docs), np.int64), 0
            for i, (low, high, times) in enumerate(lists):
                at = low + np.minimum(np.searchsorted(self.docs[low:high], docs), high - low - 1)
                hit = self.docs[at] == docs
                total[hit] += times * self.impacts[at[hit]]
                seen[i][self.rank[at[hit]] - low] = True
                gap = seen[i][first[i] :]
                if len(gap):
                    first[i] += len(gap) if gap.all() else int(gap.argmin())
                if first[i] < high - low:
                    bound += times * int(self.impacts[self.ranked[low + first[i]]])
            top, scores = np.concatenate([top, docs]), np.concatenate([scores, total])
            order = np.lexsort((top, -scores))[:k]
            top, scores = top[order], scores[order]
            if len(top) == k and bound < scores[-1]:  # an equal score could still go to a smaller id
                break
            step *= 2
        return self.ids[top[scores > 0]], scores[scores > 0]


def best_in_shards(queries: Broadcast[Queries], k: int):
    """(item, doc_id, score) of each query's best documents among those that a task reads together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0

        def searched() -> pa.RecordBatch:
            ids, sizes, counts, terms, times = (np.concatenate(x) for x in zip(*held, strict=True))
            shard = Shard(queries.value, ids, sizes, np.repeat(np.arange(len(ids)), counts), terms, times)
            found = [(item, *shard.best(of, repeats, k)) for item, of, repeats in queries.value.items]
            items = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
            docs, scores = (np.concatenate([f[i] for f in found]) for i in (1, 2))
            return pa.RecordBatch.from_arrays([pa.array(items), pa.array(docs), pa.array(scores)], names=["item", "doc_id", "score"])

        for batch in batches:
            lists = batch.column("terms")
            flat = [batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "times")]
            held.append((batch.column("doc_id").to_numpy(), batch.column("n").to_numpy(), lists.value_lengths().to_numpy(zero_copy_only=False), *flat))
            entries += len(flat[0])
            if entries >= SHARD_ENTRIES:
                yield searched()
                held, entries = [], 0
        if held:
            yield searched()

    return run


def search(docs: DataFrame, wanted: pd.DataFrame, k: int) -> DataFrame:
    """(item, doc_id, score) of the best documents of every shard for some queries, given as (item, term, times)."""
    spark = docs.sparkSession
    terms = np.unique(wanted["term"].to_numpy(np.int64).view(np.uint64))
    held = written(
        docs.mapInArrow(matches(spark.sparkContext.broadcast(terms)), "doc_id long, n long, terms array<int>, times array<int>").where("n > 0"),
        "term-counts",
    )
    size = held.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    holders = held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toPandas()
    weights = np.zeros(len(terms), np.int64)
    for term, n in zip(holders["term"], holders["n"], strict=True):
        weights[term] = math.floor(1000 * math.log((2 * size["docs"] + 2) / (2 * n + 1)))
    wanted = wanted.assign(term=np.searchsorted(terms, wanted["term"].to_numpy(np.int64).view(np.uint64)))
    items = [(int(i), g["term"].to_numpy(np.int64), g["times"].to_numpy(np.int64)) for i, g in wanted.groupby("item")]
    queries = spark.sparkContext.broadcast(Queries(weights, size["docs"], size["terms"] or 0, items))
    return held.where(F.size("terms") > 0).mapInArrow(best_in_shards(queries, k), "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents that score highest for each item, if they score above 0.

    ``docs`` has doc_id and text, ``items`` has item_id and text; more columns may be
    there.  Returns item_id, rank (from 1), doc_id and score; equal scores go to the
    smaller doc_id.  A term that an item repeats counts each time.  Texts that are NULL
    or hold no term find nothing and aren't found, and neither are documents without an
    id.  Equal items are searched once.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = written(items.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    terms = written(items.select("item", "text").mapInArrow(item_terms, "item long, term long, times long"), "item-terms")
    # Many items are searched in parts, so that a part's terms fit in every task.
    parts = terms.count() // TERMS_AT_ONCE + 1
    found = [
        written(search(docs, part, k), "found")
        for i in range(parts)
        if len(part := terms.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == i).toPandas())
    ]
    rows = docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    for part in found:
        rows = rows.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = rows.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(sent(items.select("item", "item_id")), "item").select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best documents of the ``documents`` table for each item of the ``benchmark`` table."""
    return rank_documents(*(spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark")))
