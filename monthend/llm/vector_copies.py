"""Near-copies among embeddings: a pigeonhole join over blocks of rotated vectors.

For unit vectors, a cosine of at least s means a squared distance of at most
2 - 2s.  A rotation keeps distances and spreads them over all coordinates.  Cut
into blocks, two such vectors are close in at least one block: there, the squared
distance is within the block's share of the budget.  So each block is joined by
range on its own, and what any block finds is verified on whole vectors.

A block's space is cut into cells once a label holds many vectors.  A vector
lives in one cell and visits the others that its range touches.  Each task
compares the residents of a cell with residents and visitors, and returns counts
and a spanning forest of the links, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm.components import connected_components, sent, written

SIMILARITY = 0.98
#: Coordinates in one block.
BLOCK = 16
#: Residents that one task holds at once; fuller cells are split among tasks.
RESIDENTS = 8192
#: Vectors compared with all residents in one step.
VISITORS = 256
#: Cells on each side of zero along a coordinate; a cell's number takes three bits.
SIDE = 4
#: Rounding error allowed for when distances are compared with a budget.
SLACK = 1e-9

PLACED = "vec_id long, label long, dim int, block int, cell long, resident boolean, data binary"


def rotation(dim: int) -> np.ndarray:
    """A fixed random rotation for vectors of one length."""
    q, r = np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def rotated(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates along the given axes, added up in a fixed order so that a vector gets the same ones in every task."""
    out = np.zeros((len(units), axes.shape[1]))
    for i in range(units.shape[1]):
        out += units[:, i : i + 1] * axes[i]
    return out


def unit_vectors(data: list[bytes], dim: int) -> np.ndarray:
    """Vectors at length one, in double precision; the bytes hold single or double numbers."""
    kind = np.float32 if len(data[0]) == 4 * dim else np.float64
    vectors = np.frombuffer(b"".join(data), kind).reshape(-1, dim).astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares stay finite
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def block_edges(dim: int) -> np.ndarray:
    """First coordinate of each block, and the end."""
    n = -(-dim // BLOCK)
    return np.arange(n + 1) * dim // n


def visits(part: np.ndarray, cuts: int, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, resident) of every cell that each row's range touches.

    Only the first ``cuts`` coordinates are cut.  Cells are so wide that a range
    crosses at most one border of each.
    """
    width = max(4 * reach, 1 / SIDE)
    place = np.clip(np.floor(part[:, :cuts] / width), -SIDE, SIDE - 1)
    below, above = part[:, :cuts] - place * width, (place + 1) * width - part[:, :cuts]
    step = np.where(below < above, -1, 1)
    gap = np.maximum(np.minimum(below, above), 0) ** 2
    open_side = (place + step >= -SIDE) & (place + step < SIDE)
    number = (place + SIDE).astype(np.int64)
    row, cell, used = np.arange(len(part)), np.zeros(len(part), np.int64), np.zeros(len(part))
    home = np.ones(len(part), bool)
    for j in range(cuts):
        crosses = open_side[row, j] & (used + gap[row, j] <= reach * reach + SLACK)
        moved = row[crosses]
        cell = np.concatenate([cell * 8 + number[row, j], cell[crosses] * 8 + number[moved, j] + step[moved, j]])
        used = np.concatenate([used, used[crosses] + gap[moved, j]])
        home = np.concatenate([home, np.zeros(len(moved), bool)])
        row = np.concatenate([row, moved])
    return row, cell, home


def placed(similarity: float):
    """Send each vector to its cells in every block; ``cuts`` says how many coordinates of a block are cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            cuts = batch.column("cuts").to_numpy()
            data = np.array(batch.column("data").to_pylist(), dtype=object)
            for dim, cut in sorted(set(zip(dims.tolist(), cuts.tolist(), strict=True))):
                own = np.flatnonzero((dims == dim) & (cuts == cut))
                spun = rotated(unit_vectors(data[own].tolist(), dim), rotation(dim))
                edges = block_edges(dim)
                for b, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
                    reach = np.sqrt((2 - 2 * similarity) * (high - low) / dim)
                    row, cell, home = visits(spun[:, low:high], min(cut, high - low), reach)
                    for first in range(0, len(row), 4096):
                        part = slice(first, first + 4096)
                        rows = own[row[part]]
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column("vec_id").take(pa.array(rows)), batch.column("label").take(pa.array(rows)),
                                pa.array(dims[rows], pa.int32()), pa.array(np.full(len(rows), b), pa.int32()),
                                pa.array(cell[part]), pa.array(home[part]), pa.array(data[rows], pa.binary()),
                            ],
                            names=["vec_id", "label", "dim", "block", "cell", "resident", "data"],
                        )

    return run


@dataclass
class Cell:
    """Residents of one cell in one task, with their links so far."""

    dim: int
    block: int
    similarity: float
    ids: np.ndarray
    units: np.ndarray
    spun: np.ndarray = field(init=False)
    links: np.ndarray = field(init=False)
    group: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.edges = block_edges(self.dim)
        self.axes = rotation(self.dim)[:, : self.edges[self.block + 1]]
        self.spun = rotated(self.units, self.axes)
        self.links = np.zeros(len(self.ids), np.int64)
        self.group = self.ids.copy()

    def within(self, block: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs are within a block's share of the budget.

        A matrix product decides nearly all.  The few pairs at the border are
        measured again in a fixed order, so that every task gives the same answer.
        """
        low, high = self.edges[block], self.edges[block + 1]
        x, y = a[:, low:high], b[:, low:high]
        share = (2 - 2 * self.similarity) * (high - low) / self.dim + SLACK / 1000
        gap = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
        inside = gap <= share
        for i, j in zip(*np.nonzero(np.abs(gap - share) < SLACK), strict=True):
            total = 0.0
            for p, q in zip(x[i].tolist(), y[j].tolist(), strict=True):
                total += (p - q) * (p - q)
            inside[i, j] = total <= share
        return inside

    def meet(self, ids: np.ndarray, units: np.ndarray, spun: np.ndarray) -> list[tuple[int, int]]:
        """Count the residents' links with some vectors; returns the edges that join groups of linked vectors.

        A pair within budget in several blocks counts in the first of them only.
        """
        found = self.within(self.block, self.spun, spun)
        rows, columns = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
        if not len(rows):
            return []
        linked = found[np.ix_(rows, columns)] & (self.ids[rows][:, None] != ids[columns])
        linked &= self.units[rows] @ units[columns].T >= self.similarity
        for earlier in range(self.block):
            if linked.any():
                linked &= ~self.within(earlier, self.spun[rows], spun[columns])
        self.links[rows] += linked.sum(axis=1)
        some, others = linked.any(axis=1), linked.any(axis=0)
        return self.joined(rows[some], ids[columns[others]], linked[np.ix_(some, others)])

    def joined(self, rows: np.ndarray, ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
        """Give linked vectors the smallest name among them; each change of a name is an edge."""
        if not len(rows):
            return []
        before, far = self.group[rows], np.iinfo(np.int64).max
        own, theirs = before.copy(), ids.copy()
        while True:
            theirs = np.minimum(theirs, np.where(linked, own[:, None], far).min(axis=0))
            lower = np.minimum(own, np.where(linked, theirs, far).min(axis=1))
            if (lower == own).all():
                break
            own = lower
        self.group[rows] = own
        edges = np.concatenate([np.stack([before, own], axis=1), np.stack([ids, theirs], axis=1)])
        return [(a, b) for a, b in np.unique(edges, axis=0).tolist() if a != b]


def linked_in_cells(similarity: float):
    """Links of the residents of each cell as (vec_id, n_links, other).

    ``other`` is a vector that links lead to; together, these rows connect all that
    belongs together.  Residents come first, visitors follow in any number.
    """
    names = ["label", "dim", "block", "cell", "part"]

    def rows(ids, links, others) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(links, pa.int64()), pa.array(others, pa.int64())],
            names=["vec_id", "n_links", "other"],
        )

    def counted(cell: Cell) -> pa.RecordBatch:
        some = np.flatnonzero(cell.links)
        return rows(cell.ids[some], cell.links[some], np.full(len(some), None))

    def met(cell: Cell, ids: np.ndarray, units: np.ndarray, spun: np.ndarray) -> Iterator[pa.RecordBatch]:
        for first in range(0, len(ids), VISITORS):
            part = slice(first, first + VISITORS)
            if edges := cell.meet(ids[part], units[part], spun[part]):
                a, b = zip(*edges, strict=True)
                yield rows(a, [0] * len(a), b)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, cell, waiting = None, None, []

        def settled() -> Cell:
            ids, data = zip(*waiting, strict=True)
            return Cell(now[1], now[2], similarity, np.concatenate(ids), unit_vectors([x for d in data for x in d], now[1]))

        for batch in batches:
            keys = np.stack([batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in names], axis=1)
            resident = batch.column("resident").to_numpy(zero_copy_only=False)
            marks = np.column_stack([keys, resident])
            starts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
            for low, high in zip(starts, starts[1:], strict=False):
                if low == high:
                    continue
                if (key := tuple(keys[low].tolist())) != now:
                    if waiting:
                        cell = settled()
                        yield from met(cell, cell.ids, cell.units, cell.spun)
                    if cell:
                        yield counted(cell)
                    now, cell, waiting = key, None, []
                ids = batch.column("vec_id").to_numpy()[low:high]
                data = batch.column("data").slice(low, high - low).to_pylist()
                if resident[low]:
                    waiting.append((ids, data))
                    continue
                if waiting:
                    cell, waiting = settled(), []
                    yield from met(cell, cell.ids, cell.units, cell.spun)
                if cell:
                    units = unit_vectors(data, now[1])
                    yield from met(cell, ids, units, rotated(units, cell.axes))
        if waiting:
            cell = settled()
            yield from met(cell, cell.ids, cell.units, cell.spun)
        if cell:
            yield counted(cell)

    return run


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes, in the precision they have."""
    for batch in batches:
        vectors = batch.column("embedding")
        kind = vectors.type.value_type.to_pandas_dtype()
        data = [np.array(v, kind).tobytes() for v in vectors.to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), batch.column("dim"), batch.column("cuts"), pa.array(data, pa.binary())],
            names=["vec_id", "label", "dim", "cuts", "data"],
        )


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: it isn't NULL or zero, and all its numbers are finite."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(embedding, lambda x: x != 0), F.lit(False))


def vector_components(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Vectors of equal labels linked by a cosine of at least ``similarity``.

    ``vectors`` has vec_id (unique), embedding and label (a whole number); more
    columns may be there.  Returns one row per vector: vec_id, n_links (vectors
    linked with it directly), component_id (smallest vec_id that links lead to,
    itself included) and kept (whether that is the vector itself).  No link is lost.
    Vectors without a label, NULL or zero ones, and those that hold NULL or
    non-finite numbers link with nothing.  Vectors of different lengths don't link.
    """
    numbers = "embedding" if dict(vectors.dtypes)["embedding"] == "array<float>" else F.col("embedding").cast("array<double>").alias("embedding")
    whole = vectors.select(F.col("vec_id").cast("long"), numbers, F.col("label").cast("long"))
    some = whole.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    some = some.withColumn("dim", F.size("embedding"))
    # A cut about halves what a cell holds, but sends some vectors to two cells; small labels need none.
    cuts = some.groupBy("label", "dim").agg(
        F.least(F.ceil(F.log2(F.greatest(F.count("*") / RESIDENTS, F.lit(1.0)))), F.lit(BLOCK)).cast("int").alias("cuts")
    )
    cells = (
        some.join(sent(cuts), ["label", "dim"]).select("vec_id", "label", "dim", "cuts", "embedding")
        .mapInArrow(packed, "vec_id long, label long, dim int, cuts int, data binary")
        .mapInArrow(placed(similarity), PLACED)
    )
    where = ["label", "dim", "block", "cell"]
    full = cells.where("resident").groupBy(*where).agg(F.ceil(F.count("*") / RESIDENTS).alias("parts")).where("parts > 1")
    full = written(full, "full-cells")
    own = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    tiles = (
        cells.join(sent(full), where, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("resident", F.col("resident") & (F.col("part") == own))
    )
    found = written(
        tiles.select("vec_id", *where, "part", "resident", "data")
        .repartition(*where, "part").sortWithinPartitions(*where, "part", F.desc("resident"))
        .mapInArrow(linked_in_cells(similarity), "vec_id long, n_links long, other long"),
        "vector-links",
    )
    links = found.where("n_links > 0").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    parts = connected_components(found.where("other is not null").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    joined = whole.select("vec_id").join(links, "vec_id", "left").join(parts.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component.eqNullSafe(F.col("vec_id"))).alias("kept"),
    )


def embedding_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copies among all rows of the ``embeddings`` table."""
    return vector_components(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
