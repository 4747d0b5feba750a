"""Aligns the tokens of two tokenizers and counts which tokens stand for each other.

Tokenizer A is a byte-level BPE, tokenizer B a piece BPE with byte fallback.  Where
tokens of both end at the same byte, a group of aligned tokens ends.  Most groups
hold one token of each, with the same bytes.  A precomputed map from A's ids to
B's names these pairs by A's id alone, so they are counted in vectors as long as the
vocabulary.  Only pairs of other groups are counted and looked up by a shuffle, and
the most common ones of them are sent to all tasks instead, so no pair is hot.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm.components import written
from monthend.llm.tokens import load_encoder, token_bytes

PIECES = "piece_bpe_32k.model"
#: Characters aligned in one step; a longer text is aligned alone.
CHARACTERS_AT_ONCE = 1 << 20
#: Pairs counted together in a task.
PAIRS_AT_ONCE = 1 << 21
#: The most common pairs, which every task knows.
COMMON_PAIRS = 1 << 18
#: Links in one group above which its different ids are paired, not its tokens.
WIDE = 4096
#: A pair is written as A's id times this, plus B's id.
SHIFT = 1 << 20

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "same array<int>, same_times array<long>, pairs array<long>, pair_times array<long>"
)


@dataclass(frozen=True)
class Tokenizers:
    """Both tokenizers of a folder, with tables by token id."""

    folder: str

    @cached_property
    def pieces(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=os.path.join(self.folder, PIECES))

    @cached_property
    def encode_a(self) -> Callable[[str], list[int]]:
        return load_encoder(self.folder, special=False)

    @cached_property
    def bytes_a(self) -> list[bytes]:
        return token_bytes(self.folder)

    @cached_property
    def bytes_b(self) -> list[bytes]:
        def of(i: int) -> bytes:
            piece = self.pieces.id_to_piece(i)
            return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

        return [of(i) for i in range(self.pieces.vocab_size())]

    @cached_property
    def same(self) -> np.ndarray:
        """For each id of A the id of B with the same bytes, or -1; a whole piece is preferred to a lone byte."""
        ids = {}
        for i, b in enumerate(self.bytes_b):
            if b not in ids or self.pieces.is_byte(ids[b]):
                ids[b] = i
        return np.array([ids.get(a, -1) for a in self.bytes_a])

    @cached_property
    def labels(self) -> list[np.ndarray]:
        """Ids as text with what follows them: A's inside and at the end of a group, then B's."""
        sizes = (len(self.bytes_a), ",|"), (len(self.bytes_b), ",;")
        return [np.array([f"{i}{after}" for i in range(n)], dtype=object) for n, ends in sizes for after in ends]


def sums(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key with the sum of its times."""
    if not len(keys):
        return keys, times
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(times[order], starts)


def group_links(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, times) of the links between the tokens of each group; pairs can repeat."""
    n_b = np.bincount(group_b)
    n_a = np.bincount(group_a)
    wide = np.flatnonzero(n_a * n_b > WIDE)
    first_b = np.cumsum(n_b) - n_b
    partners = n_b[group_a]
    partners[np.isin(group_a, wide)] = 0
    left = np.repeat(np.arange(len(a)), partners)
    within = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
    right = first_b[group_a[left]] + within
    found = [(group_a[left], a[left] * SHIFT + b[right], np.ones(len(left), np.int64))]
    for g in wide.tolist():
        ids_a, times_a = np.unique(a[slice(*np.searchsorted(group_a, [g, g + 1]))], return_counts=True)
        ids_b, times_b = np.unique(b[slice(*np.searchsorted(group_b, [g, g + 1]))], return_counts=True)
        pairs = (ids_a[:, None] * SHIFT + ids_b).ravel()
        found.append((np.full(len(pairs), g), pairs, np.outer(times_a, times_b).ravel()))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def align_texts(both: Tokenizers, texts: list[str | None]) -> dict[str, list]:
    """Columns of ``ALIGNED`` but the id, for some texts whose tokens fit in memory."""
    n = len(texts)
    out = {k: [0] * n for k in ("n_a", "n_b", "n_groups", "n_links")} | {"groups_sha256": [""] * n}
    out |= {k: [[]] * n for k in ("same", "same_times", "pairs", "pair_times")}
    docs, tokens_a, tokens_b, ends = [], [], [], [0]
    some = [i for i, t in enumerate(texts) if t]
    for i, ids_b in zip(some, both.pieces.encode([texts[i] for i in some], num_threads=1), strict=True):
        whole = " " + texts[i]
        data = whole.encode()
        if b"".join([both.bytes_b[t] for t in ids_b]) != data:
            continue
        ids_a = both.encode_a(whole)
        docs.append(i)
        tokens_a.append(np.array(ids_a, np.int64))
        tokens_b.append(np.array(ids_b, np.int64))
        ends.append(ends[-1] + len(data))
    if not docs:
        return out
    a, b = np.concatenate(tokens_a), np.concatenate(tokens_b)
    ends_a = np.cumsum(np.array([len(x) for x in both.bytes_a])[a])
    ends_b = np.cumsum(np.array([len(x) for x in both.bytes_b])[b])
    meets = np.zeros(ends[-1] + 1, bool)
    meets[ends_b] = True
    borders = ends_a[meets[ends_a]]
    group_a, group_b = np.searchsorted(borders, ends_a), np.searchsorted(borders, ends_b)
    doc_of = np.searchsorted(ends[1:], borders)  # of each group, among ``docs``

    # Tokens as text, A's before B's in each group.
    last_a = np.append(group_a[1:] != group_a[:-1], True)
    last_b = np.append(group_b[1:] != group_b[:-1], True)
    place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
    place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
    words = np.empty(len(a) + len(b), dtype=object)
    inner_a, end_a, inner_b, end_b = both.labels
    words[place_a] = np.where(last_a, end_a[a], inner_a[a])
    words[place_b] = np.where(last_b, end_b[b], inner_b[b])
    words = words.tolist()

    group, pair, times = group_links(a, b, group_a, group_b)
    per_doc = len(both.bytes_a) * SHIFT
    key, times = sums(doc_of[group] * per_doc + pair, times)
    owner, pair = key // per_doc, key % per_doc
    same = both.same[pair // SHIFT] == pair % SHIFT
    at = 0
    bounds = np.searchsorted(owner, np.arange(len(docs) + 1))
    groups = np.bincount(doc_of, minlength=len(docs))
    for k, i in enumerate(docs):
        size = len(tokens_a[k]) + len(tokens_b[k])
        own = slice(bounds[k], bounds[k + 1])
        fits = same[own]
        out["n_a"][i], out["n_b"][i] = len(tokens_a[k]), len(tokens_b[k])
        out["n_groups"][i], out["n_links"][i] = int(groups[k]), int(times[own].sum())
        out["groups_sha256"][i] = hashlib.sha256("".join(words[at : at + size])[:-1].encode()).hexdigest()
        out["same"][i], out["same_times"][i] = pair[own][fits] // SHIFT, times[own][fits]
        out["pairs"][i], out["pair_times"][i] = pair[own][~fits], times[own][~fits]
        at += size
    return out


def aligned(folder: str):
    """Align the tokens of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers(folder)
        for batch in batches:
            sizes = np.cumsum([len(t) for t in batch.column("text").fill_null("").to_pylist()])
            low = 0
            while low < len(batch):
                high = max(int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + CHARACTERS_AT_ONCE)), low + 1)
                found = align_texts(both, batch.column("text").slice(low, high - low).to_pylist())
                types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int32())] + [pa.list_(pa.int64())] * 3
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), *(pa.array(c, t) for c, t in zip(found.values(), types, strict=True))],
                    names=["doc_id", *found],
                )
                low = high

    return run


def numbers(column: pa.Array) -> np.ndarray:
    """All numbers in the lists of a column."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def same_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each id of A, in how many texts it stands for its like in B: one vector for all texts of a task."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        n = np.bincount(numbers(batch.column("same")))
        total = np.pad(total, (0, max(len(n) - len(total), 0)))
        total[: len(n)] += n
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["a", "n"])


def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each other pair is linked, added up in part before the shuffle."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], names=["pair", "n"])

    for batch in batches:
        held.append(numbers(batch.column("pairs")))
        size += len(held[-1])
        if size >= PAIRS_AT_ONCE:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


@dataclass(frozen=True)
class Counts:
    """Counts that every task knows: of same-byte pairs, each A id's highest, and the most common other pairs."""

    same: np.ndarray
    best: np.ndarray
    pairs: np.ndarray
    n: np.ndarray

    def common(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs are known here, and their counts."""
        if not len(self.pairs):
            return np.zeros(len(pairs), bool), np.zeros(len(pairs), np.int64)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return self.pairs[at] == pairs, self.n[at]


def known_links(counts: Broadcast[Counts]):
    """Sums over the links of each text whose counts every task knows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = counts.value
        for batch in batches:
            best, total = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for ids, times in (("same", "same_times"), ("pairs", "pair_times")):
                owner = np.repeat(np.arange(len(batch)), batch.column(ids).value_lengths().to_numpy(zero_copy_only=False))
                found, weight = numbers(batch.column(ids)), numbers(batch.column(times))
                if ids == "same":
                    a, n = found, known.same[found]
                else:
                    a, (common, n) = found // SHIFT, known.common(found)
                    weight = weight * common
                np.add.at(best, owner, weight * (n == known.best[a]))
                np.add.at(total, owner, weight * n)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(best), pa.array(total)], names=["row", "n_best", "count_sum"])

    return run


def rare_links(counts: Broadcast[Counts]):
    """(row, pair, times) of all other links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = numbers(batch.column("pairs"))
            rare = ~counts.value.common(pairs)[0]
            rows = np.repeat(batch.column("row").to_numpy(), batch.column("pairs").value_lengths().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[rare]), pa.array(pairs[rare]), pa.array(numbers(batch.column("pair_times"))[rare])],
                names=["row", "pair", "times"],
            )

    return run


def token_links(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of both tokenizers align in each text, and how common the links are.

    ``docs`` has doc_id and text; more columns may be there, and ids may repeat: each
    row is a document.  A link joins an A and a B token of one group.  Returns one row per
    document: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links that no
    other link of their A id beats in documents), count_sum (documents that hold the
    link, summed over links) and groups_sha256, a digest of the groups' ids.  A NULL or
    empty text has no tokens, nor has one that B's pieces don't give back.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    texts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned(folder), ALIGNED)
    texts = written(texts.withColumn("row", F.monotonically_increasing_id()), "aligned")

    same = texts.select("same").mapInArrow(same_counts, "a long, n long").groupBy("a").agg(F.sum("n").alias("n")).toPandas()
    pairs = written(texts.select("pairs").mapInArrow(pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    a = F.floor(F.col("pair") / SHIFT)
    highest = pairs.groupBy(a.alias("a")).agg(F.max("n").alias("n")).toPandas()
    common = pairs.orderBy(F.desc("n"), "pair").limit(COMMON_PAIRS).toPandas().sort_values("pair")

    size = 1 + int(max([-1, *same["a"], *highest["a"]]))
    same_n, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    same_n[same["a"].to_numpy(np.int64)] = same["n"]
    best[highest["a"].to_numpy(np.int64)] = highest["n"]
    best = np.maximum(best, same_n)
    counts = spark.sparkContext.broadcast(Counts(same_n, best, common["pair"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))

    sums_known = texts.select("row", "same", "same_times", "pairs", "pair_times").mapInArrow(
        known_links(counts), "row long, n_best long, count_sum long"
    )
    best_of = spark.createDataFrame(list(enumerate(best.tolist())), "a long, best long")  # as long as the vocabulary
    rare = texts.select("row", "pairs", "pair_times").mapInArrow(rare_links(counts), "row long, pair long, times long")
    sums_rare = (
        rare.join(pairs, "pair").withColumn("a", a).join(F.broadcast(best_of), "a")
        .groupBy("row").agg(
            F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n")).alias("count_sum"),
        )
    )
    totals = sums_known.unionByName(sums_rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.join(totals, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token alignment of every document of the ``documents`` table."""
    return token_links(spark.read.parquet(f"{sf_dir}/documents.parquet"))
