"""Packs tokenised documents into as few fixed-length sequences as possible.

How many pieces there are of each length is all a packing depends on, and there
are at most ``capacity`` lengths.  So the plan is made on that histogram, with
multiplicities, and pieces then look up their place by length and rank.
Dominance comes first: a full piece, and two pieces that together fill a
sequence, are at least as good as any other set holding the longer one, and are
fixed.  So is a piece with its best partner where no two others fit beside it.
Best fit in falling order packs the rest.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthend.llm.components import written
from monthend.llm.tokens import load_encoder

CAPACITY = 2048
END_OF_TEXT = 0
#: Pieces of one length are ranked in parts of about so many pieces at most.
RANKED_AT_ONCE = 200_000


def cut_points(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; all but the first are full."""
    first = (length - 1) % capacity + 1
    return [(0, first), *((s, capacity) for s in range(first, length, capacity))]


def token_pieces(tokenizer_dir: str, capacity: int):
    """Tokenise documents and describe the pieces that each is cut into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*encode(text.as_py() or ""), END_OF_TEXT], dtype="<u4")
                for piece, (start, n) in enumerate(cut_points(len(ids), capacity)):
                    rows.append((doc, piece, start, n, zlib.crc32(ids[start : start + n].tobytes())))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences) that hold all pieces of a histogram."""
    left = Counter({n: c for n, c in counts.items() if c > 0})
    plan: list[tuple[tuple[int, ...], int]] = []

    def fix(lengths: tuple[int, ...], times: int) -> None:
        if times > 0:
            plan.append((lengths, times))
            for n in lengths:
                left[n] -= times

    for n in sorted(left, reverse=True):
        if n == capacity:
            fix((n,), left[n])
        elif 2 * n > capacity:
            fix((n, capacity - n), min(left[n], left[capacity - n]))
        elif 2 * n == capacity:
            fix((n, n), left[n] // 2)
    # Where no two others fit beside the longest, its best single partner dominates.
    while left := +left:
        longest, smallest = max(left), min(left)
        second = smallest if left[smallest] > 1 else min((n for n in left if n != smallest), default=capacity)
        room = capacity - longest
        if smallest + second <= room:
            break
        fits = [n for n in left if n <= room and (n != longest or left[n] > 1)]
        if not fits:
            fix((longest,), left[longest])
        else:
            partner = max(fits)
            fix((longest, partner), left[longest] // 2 if partner == longest else min(left[longest], left[partner]))
    # Best fit: sequences with equal room and equal content are one entry.
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for n in sorted(left, reverse=True):
        todo = left[n]
        while todo:
            room = min((r for r in open_by_room if r >= n), default=None)
            if room is None:
                each = min(capacity // n, todo)
                content, times = (), todo // each
            else:
                each = min(room // n, todo)
                content, available = open_by_room[room].pop()
                times = min(available, todo // each)
                if available > times:
                    open_by_room[room].append((content, available - times))
                if not open_by_room[room]:
                    del open_by_room[room]
            after = (capacity if room is None else room) - each * n
            open_by_room.setdefault(after, []).append((content + (n,) * each, times))
            todo -= each * times
    return plan + [entry for entries in open_by_room.values() for entry in entries]


def slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first rank, last rank, first sequence, offset, repeats) of each run of equal places."""
    rows, ranks, sequence = [], Counter(), 0
    for content, times in plan:
        offset = 0
        for n, repeats in Counter(content).items():
            rows.append((n, ranks[n], ranks[n] + repeats * times - 1, sequence, offset, repeats))
            ranks[n] += repeats * times
            offset += n * repeats
        sequence += times
    return rows


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences.

    ``docs`` has doc_id and text; a NULL or empty text is the closing token alone.
    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.  Only
    documents longer than ``capacity`` are cut.  An empty table gives no rows.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = written(
        docs.select("doc_id", "text").mapInArrow(
            token_pieces(folder, capacity),
            "doc_id long, piece int, start long, length long, ids_crc32 long",
        ),
        "pieces",
    )
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # Each part of a length begins where the parts before it end.
    parts = 16 + max(counts.values(), default=0) // RANKED_AT_ONCE
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))
    sizes = pieces.groupBy("length", part.alias("part")).agg(F.count("*").alias("n"))
    begins = sizes.withColumn(
        "before",
        F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("length", "part", F.coalesce("before", F.lit(0)).alias("before"))
    places = slots(plan_packing(counts, capacity))
    table: dict[int, list] = {}
    for n, *rest in places:
        table.setdefault(n, []).append(tuple(rest))
    places = spark.createDataFrame(
        list(table.items()), "length long, runs array<struct<first:long,last:long,sequence:long,offset:long,repeats:long>>"
    )
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = (
        pieces.withColumn("part", part).withColumn("within", within)
        .join(begins, ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("within"))
        .join(F.broadcast(places), "length")
        .withColumn("run", F.filter("runs", lambda r: (r["first"] <= F.col("rank")) & (F.col("rank") <= r["last"]))[0])
    )
    step = F.col("rank") - F.col("run.first")
    return ranked.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("run.sequence") + F.floor(step / F.col("run.repeats"))).alias("sequence_id"),
        (F.col("run.offset") + step % F.col("run.repeats") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
