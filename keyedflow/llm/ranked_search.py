"""Ranked lexical search: the best documents for each of many texts.

A document scores the weighted impacts of the query's terms, where rare terms
weigh more and an impact grows with a term's occurrences and shrinks with the
document's length. Blocks of documents are indexed on their own as a K2-treap: a
grid of terms by documents is cut into quarters again and again, only quarters
that hold something are kept, and each keeps the greatest impact inside.

A query follows the paths of its terms' rows down the grid together. The greatest
impacts of a range of documents bound the score of each document in it, so ranges
are opened in the order of their bounds, and those that can't reach the best
documents found so far are never opened. Documents are laid out by length, which
keeps impacts within a range alike.

All values are integers, so results don't depend on how documents are dealt.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.contamination import item_blocks, words
from keyedflow.llm.tables import byte_texts, stage
from keyedflow.session import read_table

BEST = 10
POINTS = 1 << 21
OPENED_AT_ONCE = 512
# Number of set bits of each mask of a cell's quarters.
ONES = np.array([m.bit_count() for m in range(16)], np.int64)


def term_weight(documents: int, holding: int) -> int:
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def impacts(uses: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds per unit of weight: ``uses`` in a document of ``length`` terms; at most 1,000,000."""
    norm = 10 + 90 * length * documents // total
    return 1_000_000_000 * uses // (1000 * uses + 8 * norm)


def spread(x: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2**31, each followed by a zero bit."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


class Treap:
    """Greatest values of a sparse grid of rows by columns, as quarters within quarters.

    Cells of all levels lie in one list: ``greatest`` value, ``mask`` of the
    quarters that hold something, and where the ``first`` of them lies. Cell 0 is empty.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, doc_ids: np.ndarray):
        self.doc_ids = doc_ids
        self.depth = max(int(row.max(initial=0)), len(doc_ids) - 1).bit_length()
        code = spread(row) << 1 | spread(column)
        order = np.argsort(code)
        code, greatest = code[order], value[order]
        levels = [(greatest, np.zeros(len(code), np.int64), np.zeros(len(code), np.int64))]
        for _ in range(self.depth):
            begin = np.flatnonzero(np.diff(code >> 2, prepend=-1))
            mask = np.bitwise_or.reduceat(1 << (code & 3), begin) if len(begin) else begin
            greatest = np.maximum.reduceat(greatest, begin) if len(begin) else greatest
            code = code[begin] >> 2
            levels.append((greatest, mask, begin))
        levels.reverse()
        ends = np.cumsum([1] + [len(x[0]) for x in levels])
        # A cell's quarters lie in the level after its own, which begins where its own ends.
        self.greatest, self.mask, self.first = (np.concatenate([[0], *parts]) for parts in (
            [x[0] for x in levels], [x[1] for x in levels], [x[2] + end for x, end in zip(levels, ends[1:])]))
        self.root = 1 if len(row) else 0
        # The least document id of each range of columns, by level.
        least = np.full(1 << self.depth, np.iinfo(np.int64).max)
        least[:len(doc_ids)] = doc_ids
        self.least_id = [least]
        while len(least) > 1:
            least = least.reshape(-1, 2).min(axis=1)
            self.least_id.append(least)
        self.least_id = np.concatenate(self.least_id[::-1])

    def best(self, rows: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``count`` best columns, by falling score and rising id; scores above 0 only."""
        found_score, found_id = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Open ranges: their place in the tree of column ranges (the root is 1), level, cell of each row's path, bound.
        place, level = np.ones(1, np.int64), np.zeros(1, np.int64)
        cells = np.full((1, len(rows)), self.root, np.int64)
        bound = self.greatest[cells] @ weights
        while len(bound):
            if len(bound) > OPENED_AT_ONCE:
                top = np.argpartition(-bound, OPENED_AT_ONCE)
                now, later = top[:OPENED_AT_ONCE], top[OPENED_AT_ONCE:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            leaf = level[now] == self.depth
            ended, opened = now[leaf], now[~leaf]
            if len(ended):
                found_score = np.concatenate([found_score, bound[ended]])
                found_id = np.concatenate([found_id, self.least_id[place[ended] - 1]])
                keep = np.lexsort((found_id, -found_score))[:count]
                found_score, found_id = found_score[keep], found_id[keep]
            half = np.arange(2)
            quarter = (rows >> (self.depth - 1 - level[opened])[:, None] & 1)[:, None, :] * 2 + half[None, :, None]
            cell = cells[opened][:, None, :]
            mask = self.mask[cell]
            below = self.first[cell] + ONES[mask & (1 << quarter) - 1]
            below = np.where(mask >> quarter & 1, below, 0).reshape(2 * len(opened), len(rows))
            place = np.concatenate([place[later], (place[opened][:, None] * 2 + half).ravel()])
            level = np.concatenate([level[later], np.repeat(level[opened] + 1, 2)])
            cells = np.concatenate([cells[later], below])
            bound = np.concatenate([bound[later], self.greatest[below] @ weights])
            keep = bound > 0
            if len(found_score) == count:
                keep &= (bound > found_score[-1]) | (bound == found_score[-1]) & (self.least_id[place - 1] < found_id[-1])
            place, level, cells, bound = place[keep], level[keep], cells[keep], bound[keep]
        return found_score, found_id


def term_uses(docs: DataFrame, terms: dict[bytes, int], text: str) -> DataFrame:
    """``(doc_id, length, terms, uses)`` per document: its number of terms, and which of ``terms`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            length, held, uses = [], [], []
            for body in byte_texts(batch.column("text")):
                found = words(body)
                known = Counter(filter(number.__contains__, found))
                length.append(len(found))
                held.append([number[t] for t in known])
                uses.append(list(known.values()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(length, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                                              pa.array(uses, pa.list_(pa.int32()))], ["doc_id", "length", "terms", "uses"])

    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(run, "doc_id long, length long, terms array<int>, uses array<int>")


def holding_documents(found: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term; every task counts its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], ["term", "held"])

    sums = found.select("terms").mapInArrow(run, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toArrow()
    held = np.zeros(terms, np.int64)
    held[sums["term"].to_numpy()] = sums["held"].to_numpy()
    return held


def grids(batches: Iterator[pa.RecordBatch], documents: int, total: int, limit: int) -> Iterator[Treap]:
    """Treaps over consecutive documents, each of about ``limit`` points."""
    waiting, points = [], 0
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            waiting.append(batch)
            points += len(batch.column("terms").flatten())
        if waiting and (batch is None or points >= limit):
            rows = pa.Table.from_batches(waiting).combine_chunks()
            doc_id, length = rows["doc_id"].to_numpy(), rows["length"].to_numpy()
            held, uses = (rows[c].combine_chunks().flatten().to_numpy() for c in ("terms", "uses"))
            order = np.lexsort((doc_id, length))
            column = np.empty(len(order), np.int64)
            column[order] = np.arange(len(order))
            size = rows["terms"].combine_chunks().value_lengths().to_numpy()
            value = impacts(uses.astype(np.int64), np.repeat(length, size), documents, total)
            yield Treap(held, np.repeat(column, size), value, doc_id[order])
            waiting, points = [], 0


def search(docs: DataFrame, items: DataFrame, text: str = "text", count: int = BEST,
           points: int = POINTS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``count`` best documents of each item, equal scores by rising ``doc_id``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z lowered. Each
    term of an item counts once; rows of ``items`` with the same id are one item. Items
    and documents without terms find nothing. Documents without an id count in the
    statistics, but are not returned. Items are taken in blocks of bounded size,
    each against all documents, and documents are indexed ``points`` grid points at a time.
    """
    kind = items.schema["item_id"].dataType
    merged = items.where("text IS NOT NULL").groupBy("item_id").agg(F.array_join(F.collect_set("text"), "\n").alias("text"))
    ranked = None
    for block in item_blocks(merged):
        queries = {item: sorted(set(words(body))) for item, body in block}
        terms = {t: i for i, t in enumerate(sorted(set(chain.from_iterable(queries.values()))))}
        found = stage(term_uses(docs, terms, text), "term_uses")
        documents, total = found.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
        held = holding_documents(found, len(terms))
        weights = np.array([term_weight(documents, int(n)) for n in held], np.int64)
        rows = {item: np.array([i for i in map(terms.get, t) if held[i]], np.int64) for item, t in queries.items()}
        shared = docs.sparkSession.sparkContext.broadcast((rows, weights, documents, total))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            rows, weights, documents, total = shared.value
            for grid in grids(batches, documents, total, points):
                for item, row in rows.items():
                    score, doc_id = grid.best(row, weights[row], count)
                    yield pa.RecordBatch.from_arrays([pa.array([item] * len(score), pa.string()), pa.array(doc_id), pa.array(score)],
                                                     ["item_id", "doc_id", "score"])

        best = found.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(run, "item_id string, doc_id long, score long")
        ranked = best if ranked is None else ranked.unionByName(best)
    if ranked is None:
        ranked = docs.sparkSession.createDataFrame([], "item_id string, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return ranked.withColumn("rank", place).where(F.col("rank") <= count).select(
        F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents most like each item of ``benchmark``."""
    return search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
