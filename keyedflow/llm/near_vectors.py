"""Near-duplicate vectors by cosine, from 8-bit products with error bounds.

Equal vectors are compared once. All others are dealt into tiles, so that any
two meet in one task. There each vector is scaled to 8-bit integers, and one
matrix product gives the approximate cosine of every pair of the tile. Each
vector's own quantisation error bounds how far that can be off; only pairs that
may reach the threshold are computed again in double precision.

Vectors that are null, zero, or hold nulls, NaN or infinities link with
nothing. Vectors of different lengths don't link either.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.grouping import Forest, components, groups, tiled
from keyedflow.llm.tables import stage
from keyedflow.session import read_table

COSINE = 0.9
TILE_ROWS = 3000


def with_nodes(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` with ``node``, a digest of the vector (null if it links with nothing), and ``body``, its doubles."""
    kept = [c for c in rows.columns if c != vector]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, bodies = [], []
            for value in batch.column(vector):
                body = np.array(value.values.to_numpy(zero_copy_only=False), np.float64) + 0.0 if value.is_valid else np.zeros(0)
                fit = len(body) and np.isfinite(body).all() and body.any()
                bodies.append(body.tobytes() if fit else None)
                nodes.append(blake2b(bodies[-1], digest_size=16).digest() if fit else None)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(nodes, pa.binary()), pa.array(bodies, pa.binary())], [*kept, "node", "body"])

    schema = rows.select(*kept).withColumns({"node": F.unhex(F.lit("")), "body": F.unhex(F.lit(""))}).schema
    return rows.select(*kept, vector).mapInArrow(run, schema)


class Tile:
    """Unit vectors with their 8-bit form and error bounds."""

    def __init__(self, bodies: list[bytes]):
        raw = np.frombuffer(b"".join(bodies), np.float64).reshape(len(bodies), -1)
        raw = raw / np.abs(raw).max(1, keepdims=True)
        self.unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
        self.step = np.abs(self.unit).max(1) / 127
        whole = np.rint(self.unit / self.step[:, None])
        self.error = np.linalg.norm(self.unit - whole * self.step[:, None], axis=1) + 1e-12
        # products of 8-bit integers stay exact in single precision up to 2 ** 24
        self.whole = whole.astype(np.float32 if whole.shape[1] * 127 ** 2 < 1 << 24 else np.float64)

    def links(self, other: Tile, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index pairs with a cosine of ``least`` or more, a few rows at a time."""
        for low in range(0, len(self.unit), 500):
            part = slice(low, low + 500)
            product = self.whole[part] @ other.whole.T
            # |x.y - x'.y'| <= |x - x'| + |y - y'| + |x - x'||y - y'| for unit vectors
            room = self.error[part].max() + other.error.max() + self.error[part].max() * other.error.max()
            product *= other.step.astype(product.dtype)
            i, j = np.nonzero(product >= ((least - room - 1e-5) / self.step[part]).astype(product.dtype)[:, None])
            own = self.error[part][i] + other.error[j] + self.error[part][i] * other.error[j]
            sure = product[i, j] * self.step[part][i] >= least - own - 1e-5
            i, j = i[sure] + low, j[sure]
            for at in range(0, len(i), 100_000):
                a, b = i[at:at + 100_000], j[at:at + 100_000]
                near = np.einsum("ij,ij->i", self.unit[a], other.unit[b]) >= least
                yield a[near], b[near]


def _tile_links(members: DataFrame, least: float) -> DataFrame:
    """Per tile: ``(node, root, n)``, where ``n`` counts the vectors linked with the node, and roots join linked nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "tile"):
            nodes, bodies, copies = (table[c].to_pylist() for c in ("node", "body", "copies"))
            chunk = table["chunk"].to_numpy()
            chunk, copies = table["chunk"].to_numpy(), np.array(copies)
            within = table["within"][0].as_py()
            forest, root, count = Forest(), np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
            width = np.array([len(b) for b in bodies])
            for size in np.unique(width):
                left, *right = [np.flatnonzero((width == size) & (chunk == c)) for c in np.unique(chunk)]
                if not within and not (len(left) and right and len(right[0])):
                    continue
                a = Tile([bodies[i] for i in left])
                b, other = (a, left) if within else (Tile([bodies[i] for i in right[0]]), right[0])
                for i, j in a.links(b, least):
                    p, q = left[i], other[j]
                    if within:
                        p, q = p[i < j], q[i < j]
                    np.add.at(count, p, copies[q])
                    np.add.at(count, q, copies[p])
                    apart = np.unique(np.stack([root[p], root[q]]), axis=1)
                    for x, y in zip(*apart[:, apart[0] != apart[1]].tolist()):
                        forest.link(x, y)
                    root = np.array([forest.root(x) for x in root.tolist()])
            linked = np.flatnonzero(count).tolist()
            if linked:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([nodes[i] for i in linked], pa.binary()), pa.array([nodes[root[i]] for i in linked], pa.binary()),
                     pa.array(count[linked])], ["node", "root", "n"])

    return (members.select("tile", "chunk", "within", "node", "body", "copies").repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(run, "node binary, root binary, n long"))


def near_duplicates(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", least: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``rows``.

    ``n_links`` counts the other vectors with a cosine of ``least`` or more, and
    ``component_id`` is the least id reachable through links, the row's own
    included.
    """
    marked = stage(with_nodes(rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")), "vector"), "vectors")
    nodes = stage(marked.where("node IS NOT NULL").groupBy("node")
                  .agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.first("body").alias("body")), "vector_nodes")
    members = nodes.withColumns({"all": F.lit(0), "size": F.lit(nodes.count())})
    links = stage(_tile_links(tiled(members, "all", "node", "size", TILE_ROWS), least), "vector_links")
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    grouped = (nodes.drop("body").join(components(links.select("node", "root")), "node", "left").join(counts, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    lowest = grouped.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    found = grouped.join(lowest, "root").select("node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return marked.drop("body").join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Direct links, group and whether it is kept, for every vector of ``embeddings``."""
    found = near_duplicates(read_table(spark, base, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
