"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected at random to eight dimensions, several times, and
each projection is decoded to the nearest point of the E8 lattice. Vectors at
a small angle mostly share the cell of a table or lie in neighbouring cells,
which are probed too; those that meet are compared by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import merge_roots, whole_runs
from clickflow.llm.components import connected_components
from clickflow.sources import sinks


def _shortest_vectors() -> np.ndarray:
    """The 240 steps from an E8 lattice point to its nearest neighbours."""
    whole = []
    for (i, j), signs in product(combinations(range(8), 2), product((1, -1), repeat=2)):
        step = np.zeros(8)
        step[[i, j]] = signs
        whole.append(step)
    half = [signs for signs in product((0.5, -0.5), repeat=8) if np.prod(signs) > 0]
    return np.concatenate([whole, half])


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest point with whole coordinates of an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    error = x[odd] - near[odd]
    worst = np.abs(error).argmax(axis=1)
    near[odd, worst] += np.where(error[np.arange(len(odd)), worst] < 0, -1, 1)
    return near


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Decode rows of eight coordinates to the nearest E8 lattice point."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


class LatticeHash:
    """Random projections to E8 cells: for each table a vector's own cell and the ``probes`` cells next nearest to it.

    A table joins ``blocks`` independent lattice points into one cell, and
    ``cell`` is the lattice's unit of length in the space of unit vectors.
    """

    def __init__(self, dimensions: int, tables: int, blocks: int, cell: float, probes: int, seed: int = 7):
        random = np.random.default_rng((seed, dimensions))
        self.tables, self.blocks, self.probes = tables, blocks, probes
        self.projection = random.standard_normal((tables, blocks, dimensions, 8)) / (cell * np.sqrt(8))
        self.shift = random.random((tables, blocks, 8))
        self.weights = random.integers(1, 1 << 63, (tables, blocks, 8)) | 1
        self.steps = _shortest_vectors()

    def cells(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell numbers of unit vectors: own cells (n, tables) and probed cells (n, tables, probes)."""
        own = np.zeros((len(unit), self.tables), np.int64)
        near = np.zeros((len(unit), self.tables, self.probes), np.int64)
        rows = np.arange(len(unit))[:, None]
        for table in range(self.tables):
            closeness, change = [], []
            for block in range(self.blocks):
                x = unit @ self.projection[table, block] + self.shift[table, block]
                point = nearest_lattice_point(x)
                weight = self.weights[table, block]
                own[:, table] += (2 * point).astype(np.int64) @ weight
                closeness.append((x - point) @ self.steps.T)
                change.append((2 * self.steps).astype(np.int64) @ weight)
            closeness, change = np.concatenate(closeness, axis=1), np.concatenate(change)
            best = np.argsort(-closeness, axis=1, kind="stable")[:, : self.probes]
            near[:, table] = own[:, table, None] + change[best]
        return own, near


#: Vectors of one cell that are compared in one piece; larger cells are cut into blocks that meet pair by pair.
_BLOCK = 1024


def _distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Comparable vectors, one for each label and exact value, with the smallest id and the number of copies."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where("label is not null and embedding is not null").where(~bad & F.exists("embedding", lambda x: x != 0))
    return usable.groupBy("label", "copy_of").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )


def _hashed(distinct: DataFrame, tables: int, blocks: int, cell: float, probes: int) -> DataFrame:
    """Unit vectors in double precision with their own and probed cells."""

    def with_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[int, LatticeHash] = {}
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("embedding"))
            sizes = np.diff(column.offsets.to_numpy())
            values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                unit = values[starts[rows][:, None] + np.arange(size)]
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
                if size not in hashes:
                    hashes[size] = LatticeHash(size, tables, blocks, cell, probes)
                own, near = hashes[size].cells(unit)
                take = pa.array(rows)
                lists = [pa.array(list(x.reshape(len(rows), -1))) for x in (unit, own, near)]
                yield pa.record_batch(
                    [batch.column(name).take(take) for name in ("vec_id", "label", "copies")] + lists, ["vec_id", "label", "copies", "unit", "own", "near"]
                )

    kinds = {name: kind for name, kind in distinct.dtypes}
    return distinct.mapInArrow(
        with_cells,
        f"vec_id {kinds['vec_id']}, label {kinds['label']}, copies long, unit array<double>, own array<long>, near array<long>",
    )


def _linked(cosine: float):
    """Compare the vectors of each bucket and count every link in the first place only where its two vectors meet."""

    def matrix(table: pa.Table, name: str) -> np.ndarray:
        column = table[name].combine_chunks()
        return column.flatten().to_numpy().reshape(len(column), -1)

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in whole_runs(batches, "bucket"):
            bucket = run["bucket"].to_numpy()
            edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
            for first, last in zip(edges, edges[1:]):
                part = run.slice(first, last - first)
                unit, own = matrix(part, "unit"), matrix(part, "own")
                near = matrix(part, "near").reshape(*own.shape, -1)
                ids, copies, side, home = (part[name].to_numpy() for name in ("vec_id", "copies", "side", "home"))
                at = int(part["at"][0].as_py())
                left, right = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if side.any() else (np.arange(len(ids)),) * 2
                a, b = np.nonzero(unit[left] @ unit[right].T >= cosine)
                a, b = left[a], right[b]
                keep = (home[a] | home[b]) & (ids[a] != ids[b]) & (side.any() | (a < b))
                a, b = a[keep], b[keep]
                same = own[a] == own[b]
                to_a, to_b = (near[b] == own[a][:, :, None]).any(axis=2), (near[a] == own[b][:, :, None]).any(axis=2)
                earlier = (same | to_a | to_b)[:, :at].any(axis=1)
                # a pair in different cells may probe each other: it counts in the cell of the smaller id
                twice = ~same[:, at] & to_a[:, at] & to_b[:, at] & np.where(ids[a] < ids[b], ~home[a], ~home[b])
                a, b = a[~earlier & ~twice], b[~earlier & ~twice]
                count = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                order = np.argsort(ids, kind="stable")
                place = np.argsort(order)
                root = order[merge_roots(np.arange(len(ids)), place[a], place[b])[place]]
                found = np.flatnonzero(count)
                yield pa.record_batch(
                    [pa.array(ids[found]), pa.array(count[found].astype(np.int64)), pa.array(ids[root[found]])], ["vec_id", "links", "root"]
                )

    return links


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.98, tables: int = 12, blocks: int = 2, cell: float = 0.6, probes: int = 2
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Takes ``vec_id``, ``label`` and ``embedding``. Returns one row per input
    row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether that is its own). A row links with nothing if its label or vector
    is null, or the vector is zero, of another length or holds a null or
    non-finite value. ``cell`` is the lattice's unit, about three times the
    distance of the farthest vectors to be linked.

    Exact copies are compared once. Cells that hold a single vector go no
    further; a crowded one is cut into blocks, so a task never holds more than
    two of them, and gives counts and one link for each vector, not its pairs.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "label", "embedding").withColumn(
        "copy_of", F.sha2(F.concat_ws(",", F.transform("embedding", lambda x: F.coalesce(x.cast("string"), F.lit("null")))), 256)
    )
    hashed = _hashed(_distinct_vectors(rows), tables, blocks, cell, probes)
    hashed = sinks.write_mart(hashed, sinks.run_dir(spark, "vector-cells"))

    def entry(at, cells, home):
        key = F.xxhash64(F.col("label"), F.size("unit"), at, cells)
        return F.struct(at.alias("at"), key.alias("key"), F.lit(home).alias("home"))

    own = F.transform("own", lambda cells, i: entry(i, cells, True))
    near = F.transform("near", lambda cells, i: entry(F.floor(i / probes).cast("int"), cells, False))
    entries = hashed.select("vec_id", F.explode(F.concat(own, near)).alias("entry")).select("vec_id", "entry.*")
    shared = entries.groupBy("key").agg(F.count("*").alias("members"), F.max("home").alias("lived_in")).where("members > 1 and lived_in")
    parts = F.ceil(F.col("members") / _BLOCK).cast("int")
    block = F.pmod(F.xxhash64("vec_id"), parts).cast("int")
    meetings = (
        entries.join(shared, "key")
        .select("vec_id", "at", "home", "key", block.alias("block"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select(
            "vec_id", "at", "home",
            F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"),
            (F.col("block") > F.col("other")).cast("int").alias("side"),
        )
    )
    together = meetings.join(hashed.drop("label"), "vec_id").repartition("bucket").sortWithinPartitions("bucket")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    links = together.mapInArrow(_linked(cosine), f"vec_id {kind}, links long, root {kind}")
    links = sinks.write_mart(links, sinks.run_dir(spark, "vector-links"))
    components = connected_components(links, "vec_id", "root")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (
        _distinct_vectors(rows)
        .drop("embedding")
        .join(counts, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            F.col("label").alias("_label"), F.col("copy_of").alias("_copy_of"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    joined = rows.join(classes, (F.col("label") == F.col("_label")) & (F.col("copy_of") == F.col("_copy_of")), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
