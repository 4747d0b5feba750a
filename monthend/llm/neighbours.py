"""Nearest neighbours by inner product as a block matrix join with int8 tiles.

Queries and candidates are packed into blocks.  Each tile multiplies the int8
codes of one query block with those of one candidate block and bounds every
inner product from both sides by the quantisation error.  Only pairs whose upper
bound reaches the query's k-th lower bound are computed again in double
precision.  A task keeps one heap per query across its tiles; the heaps' rows
then meet per query.  The bounds are strict, so the result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthend.llm.components import written

NEIGHBOURS = 20
#: Vectors in a block.  Every block of queries is sent to every row of tiles and every block of candidates to
#: every block of queries, so twice the size halves what is shuffled.
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 4096
#: Candidate blocks that one task meets for a query block.
TILES_IN_A_ROW = 4
#: Queries whose products with a candidate block are held at once.
QUERIES_AT_ONCE = 256


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, each vector's scale, and the length of what rounding changed."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None])
    error = np.linalg.norm(vectors - codes * scale[:, None], axis=1)
    return codes.astype(np.int8), scale, error * (1 + 1e-9)


def tile_neighbours(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, heaps: dict[int, list], k: int
) -> None:
    """Add a tile's nearest candidates to the queries' heaps of (score, -id)."""
    coded = quantise(vectors)
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(first, first + QUERIES_AT_ONCE)
        strip_neighbours(query_ids[part], queries[part], ids, vectors, coded, heaps, k)


def strip_neighbours(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
    coded: tuple[np.ndarray, np.ndarray, np.ndarray], heaps: dict[int, list], k: int,
) -> None:
    """The tile's part for some of its queries; ``coded`` are the candidates as :func:`quantise` gives them."""
    a, scale_a, error_a = quantise(queries)
    b, scale_b, error_b = coded
    exact_in = np.float32 if queries.shape[1] <= 1024 else np.float64  # sums of int8 products stay whole numbers
    estimate = (a.astype(exact_in) @ b.T.astype(exact_in)).astype(np.float64) * scale_a[:, None] * scale_b
    # |q.x - q'.x'| <= |q - q'| |x| + |q'| |x - x'|
    size_a = np.linalg.norm(queries, axis=1) + error_a
    size_b = np.linalg.norm(vectors, axis=1)
    slack = (error_a[:, None] * size_b + size_a[:, None] * error_b) * (1 + 1e-9) + 1e-300
    for i, own in enumerate(query_ids.tolist()):
        heap = heaps.setdefault(own, [])
        others = ids != own
        low = np.where(others, estimate[i] - slack[i], -np.inf)
        least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
        if len(heap) == k:
            least = max(least, heap[0][0])
        survivors = np.flatnonzero(others & (estimate[i] + slack[i] >= least))
        scores = (vectors[survivors] * queries[i]).sum(axis=1)
        # Among the survivors, equal scores go to smaller ids.
        for j in np.lexsort((ids[survivors], -scores))[:k].tolist():
            entry = (float(scores[j]), -int(ids[survivors[j]]))
            if len(heap) < k:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            else:
                break


def join_tiles(k: int):
    """Run the tiles of a partition; consecutive tiles of a query block share their heaps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, heaps = None, {}

        def rows() -> pa.RecordBatch:
            flat = [(q, -minus, s) for q, heap in heaps.items() for s, minus in heap]
            columns = list(zip(*flat, strict=True)) or [(), (), ()]
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                names=["query_id", "vec_id", "score"],
            )

        for batch in batches:
            for row in batch.to_pylist():
                if now not in (None, (row["dim"], row["query_block"])):
                    yield rows()
                    heaps = {}
                now = (row["dim"], row["query_block"])
                shape = (-1, row["dim"])
                tile_neighbours(
                    np.array(row["query_ids"], np.int64), np.frombuffer(row["queries"], np.float32).reshape(shape).astype(np.float64),
                    np.array(row["ids"], np.int64), np.frombuffer(row["vectors"], np.float32).reshape(shape).astype(np.float64),
                    heaps, k,
                )
        yield rows()

    return run


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes, so that a block is one array."""
    for batch in batches:
        data = [np.array(v, np.float32).tobytes() for v in batch.column("embedding").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("dim"), pa.array(data, pa.binary())], names=["vec_id", "dim", "data"]
        )


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """(dim, block, ids, data): up to about ``size`` vectors of one length in each row, dealt by a hash."""
    counts = vectors.groupBy("dim").agg(F.ceil(F.count("*") / size).alias("n_blocks"))
    return (
        vectors.join(F.broadcast(counts), "dim")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("n_blocks")))
        .groupBy("dim", "block", "n_blocks").agg(F.collect_list(F.struct("vec_id", "data")).alias("rows"))
        .select("dim", "block", "n_blocks", F.col("rows.vec_id").alias("ids"),
                F.expr("unhex(array_join(transform(rows.data, d -> hex(d)), ''))").alias("data"))
    )


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, all other rows being candidates.

    ``vectors`` has vec_id (unique) and embedding.  Returns query_id, rank, vec_id and
    score; ties go to the smaller vec_id.  Vectors that are NULL, empty, zero or hold
    NULL or non-finite numbers take no part; vectors meet only others of their length.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))
    usable = usable.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"), F.size("embedding").alias("dim"))
    packed = usable.mapInArrow(pack, "vec_id long, dim int, data binary")
    candidates = written(blocks(packed, CANDIDATE_BLOCK), "blocks")
    queries = written(blocks(packed.where(is_query), QUERY_BLOCK), "blocks")
    # Each query block goes to every row of tiles, and each candidate block to every query block, in one shuffle.
    row = F.floor(F.col("block") / TILES_IN_A_ROW)
    query_blocks = queries.groupBy("dim").agg((F.max("n_blocks") - 1).alias("last"))
    rows = candidates.groupBy("dim").agg(F.max(row).alias("last"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last")))
    left = candidates.join(F.broadcast(query_blocks), "dim").select(
        "dim", every.alias("query_block"), row.alias("row"), "ids", F.col("data").alias("vectors")
    )
    right = queries.join(F.broadcast(rows), "dim").select(
        "dim", F.col("block").alias("query_block"), every.alias("row"), F.col("ids").alias("query_ids"), F.col("data").alias("queries")
    )
    # A merge join leaves the tiles of a query block side by side.
    partial = left.join(right.hint("merge"), ["dim", "query_block", "row"]).mapInArrow(
        join_tiles(k), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Neighbours of every embedding whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
