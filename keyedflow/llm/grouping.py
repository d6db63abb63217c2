"""Groups too large for one task, pairs within groups, and connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.tables import stage


def tiled(members: DataFrame, group: str, member: str, size: str, tile_rows: int) -> DataFrame:
    """Spread each group over tiles so that any two members meet in one of them.

    ``size`` holds the group's row count. A group of up to ``tile_rows`` is one
    tile. A larger one is cut into chunks, and each pair of chunks forms a
    tile, so that no task needs a whole group. Adds the columns ``tile``,
``chunk`` (the member's own chunk in its group) and ``within`` (whether the
tile pairs that chunk with itself).
    """
    chunks = F.ceil(F.col(size) / F.lit(tile_rows)).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_chunks")).cast("int")
    return (members.withColumn("_chunks", chunks).withColumn("chunk", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
            .withColumn("tile", F.xxhash64(group, F.least("chunk", "_other"), F.greatest("chunk", "_other")))
            .withColumn("within", F.col("chunk") == F.col("_other")).drop("_chunks", "_other"))


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with one value of ``key``, from batches sorted by it."""
    import numpy as np

    held: list = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if held and values[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = values[a]
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Union-find whose roots are the least members."""

    def __init__(self) -> None:
        self.up: dict = {}

    def root(self, x):
        up, top = self.up, x
        while (above := up.get(top, top)) != top:
            top = above
        while (above := up.get(x, x)) != top:
            up[x], x = top, above
        return top

    def link(self, a, b) -> bool:
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        low, high = (a, b) if a < b else (b, a)
        self.up[high] = low
        return True

    def edges(self) -> Iterable[tuple]:
        """(member, root) for every member that is not a root."""
        return [(x, self.root(x)) for x in list(self.up)]


def _contract(edges: DataFrame) -> DataFrame:
    """Replace the links ``(node, root)`` inside each partition by one star per linked set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, schema = Forest(), None
        for batch in batches:
            schema = batch.schema
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                forest.link(a, b)
        found = forest.edges()
        for at in range(0, len(found), 50_000):
            node, root = zip(*found[at:at + 50_000])
            yield pa.RecordBatch.from_arrays([pa.array(node, schema.types[0]), pa.array(root, schema.types[1])], schema.names)

    return edges.mapInArrow(run, edges.schema)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of links between two columns of one type.

    Returns ``(node, root)`` for every linked node but the least of its
    component, which is the root. Each partition first contracts its own links.
    Then, round by round, every node and its neighbours move to the least of
    them, until each component is one star. Links only move through shuffles,
    and each round is a written table.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root")
    links = stage(_contract(links.distinct()), "links")
    while not _is_star(links):
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        moved = both.join(least, "node").select(F.col("root").alias("_a"), F.col("least").alias("_b"))
        own = least.select(F.col("node").alias("_a"), F.col("least").alias("_b"))
        links = moved.unionByName(own).select(F.greatest("_a", "_b").alias("node"), F.least("_a", "_b").alias("root"))
        links = stage(_contract(links.where("node <> root").distinct()), "links")
    return links


def _is_star(links: DataFrame) -> bool:
    """Whether each node has one root and no root is itself a node."""
    ends = links.select(F.explode(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("n"), F.lit(0).alias("r")),
                                          F.struct(F.col("root").alias("id"), F.lit(0).alias("n"), F.lit(1).alias("r")))).alias("e"))
    count = ends.groupBy("e.id").agg(F.sum("e.n").alias("n"), F.max("e.r").alias("r"))
    return count.where("n > 1 OR (n > 0 AND r > 0)").isEmpty()
