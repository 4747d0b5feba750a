"""Finds benchmark items inside documents by containment of their word shingles.

Items are partitioned by size.  An item's sketch is its smallest shingle hashes,
so many for its size class that a document holding enough of the item must hold
one of them.  Documents look up all their shingles in the sketches, however long
they are, and the items found are verified by counting all shingles that the
document and the item share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm.shingles import WIDTH, runs_of, shingle_sets, text_words

#: Share of an item's shingles that a document must hold.
CONTAINED = 0.75
#: Items are sent to the scan in blocks of about so many shingles; each block is one more scan.
BLOCK_SHINGLES = 2_000_000


def sketch_size(n: int) -> int:
    """Hashes kept for items of up to the next power of two of ``n`` shingles.

    A document with at least CONTAINED of n shingles misses at most n - ceil(CONTAINED * n)
    of them, so one more than that can't all be missing.
    """
    top = 1 << (n - 1).bit_length()
    return min(n, top - int(np.ceil(CONTAINED * top)) + 1)


class ItemIndex:
    """Sketches of some items, with their whole shingle sets for verification; short items by their number of words."""

    def __init__(self, ids: list[int | None], sets: list[np.ndarray], words: list[int]) -> None:
        self.short: dict[int, list[tuple[int | None, np.uint64]]] = {}
        for i, s, n in zip(ids, sets, words, strict=True):
            if n < WIDTH:
                self.short.setdefault(n, []).append((i, s[0]))
        whole = [k for k, n in enumerate(words) if n >= WIDTH]
        self.ids, self.sets = [ids[k] for k in whole], [sets[k] for k in whole]
        sets = self.sets
        hashes = [s[: sketch_size(len(s))] for s in sets]
        owners = np.repeat(np.arange(len(sets)), [len(h) for h in hashes])
        flat = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.hashes, self.owners = flat[order], owners[order]

    def contained_in(self, tokens: np.ndarray) -> list[tuple[int, float]]:
        """(item, contained share) of the items that a document's sorted shingles hold."""
        if not len(self.hashes) or not len(tokens):
            return []
        at = np.minimum(np.searchsorted(tokens, self.hashes), len(tokens) - 1)
        found = []
        for i in np.unique(self.owners[tokens[at] == self.hashes]).tolist():
            share = len(np.intersect1d(tokens, self.sets[i], assume_unique=True)) / len(self.sets[i])
            if share >= CONTAINED:
                found.append((self.ids[i], share))
        return found


    def short_in(self, words: np.ndarray) -> list[tuple[int | None, float]]:
        """The short items whose words stand in a document one after the other."""
        found = []
        for n, items in self.short.items():
            runs = np.unique(runs_of(words, n))
            found += [(i, 1.0) for i, run in items if len(runs) and runs[min(np.searchsorted(runs, run), len(runs) - 1)] == run]
        return found


def item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """The benchmark's items in blocks of bounded size; an item without words is left out."""
    ids, sets, words, size = [], [], [], 0
    for row in items.where("text is not null").select("item_id", "text").toLocalIterator():
        text = pa.array([row.text], pa.string())
        n = len(next(text_words(text)))
        if not n:
            continue
        ids.append(row.item_id)
        sets.append(next(shingle_sets(text)))
        words.append(n)
        size += len(sets[-1])
        if size >= BLOCK_SHINGLES:
            yield ItemIndex(ids, sets, words)
            ids, sets, words, size = [], [], [], 0
    if ids:
        yield ItemIndex(ids, sets, words)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, containment) for every benchmark item that a document holds.

    ``docs`` has doc_id and text, ``items`` item_id and text.  NULL and empty texts
    hold nothing, and repeated items are reported each under its own id, which may be NULL.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, containment double"
    found = spark.createDataFrame([], schema)
    for index in item_blocks(items):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                docs = batch.column("doc_id").to_pylist()
                rows = [
                    (doc, item, share)
                    for doc, tokens in zip(docs, shingle_sets(batch.column("text")), strict=True)
                    for item, share in shared.value.contained_in(tokens)
                ]
                if shared.value.short:
                    texts = zip(docs, text_words(batch.column("text")), strict=True)
                    rows += [(doc, item, share) for doc, words in texts for item, share in shared.value.short_in(words)]
                columns = list(zip(*rows, strict=True)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                    names=["doc_id", "item_id", "containment"],
                )

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items held by the documents of the ``documents`` table."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
