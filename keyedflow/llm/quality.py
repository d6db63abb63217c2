"""Document quality from line labels of a linear-chain conditional random field.

Each line is described by the make-up of its characters and by how often a
word repeats the one before it, together with the same figures of the lines
around it. The model labels every line good or bad; neighbouring lines prefer
equal labels as far as the training documents do. A document's score is the
mean marginal probability of "good" over its lines, weighted by length.

The model is fitted on a bounded sample of labelled documents
(``TRAINING_DOCS``) whose lines all carry the document's label. A text without
lines gets the share of good documents in that sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.hashing import RangeHasher, spans
from keyedflow.llm.labelled import held_out, training_texts
from keyedflow.llm.tables import flat_bytes, text_blocks
from keyedflow.session import read_table

TRAINING_DOCS = 4000
THRESHOLD = 0.3
BLOCK = 2 << 20

# Characters whose share in a line is a feature.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:'\"()-", b"#$%&*@^~", b"|<>{}[]\\/=_+`", b" \t"]
WIDTH = len(KINDS) + 4


class Lines:
    """Line features of a block of texts."""

    def __init__(self) -> None:
        self.hasher = RangeHasher()
        self.kind = np.zeros((len(KINDS), 256), np.int32)
        for k, chars in enumerate(KINDS):
            self.kind[k, list(chars)] = 1
        self.space = np.zeros(256, bool)
        self.space[[0x20, *range(0x09, 0x0E)]] = True

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features per line, byte length per line, and number of lines per text."""
        body, ends = flat_bytes(texts)
        if not len(body):
            return np.zeros((0, 3 * WIDTH)), np.zeros(0), np.zeros(len(ends) - 1, np.int64)
        start = np.union1d(np.flatnonzero(body == 10) + 1, ends[:-1])
        start = start[start < len(body)]
        size = np.diff(np.append(start, len(body)))
        own = np.empty((len(start), WIDTH), np.float32)
        for k, table in enumerate(self.kind):
            own[:, k] = np.add.reduceat(table[body], start) / size
        self.hasher.load(body)
        a, b = spans(~self.space[body], np.append(start, len(body)))
        word = self.hasher.ranges(a, b)
        line = np.searchsorted(start, a, side="right") - 1
        again = np.zeros(len(word), bool)
        again[1:] = (word[1:] == word[:-1]) & (line[1:] == line[:-1])
        words = np.bincount(line, minlength=len(start))
        own[:, -4] = np.bincount(line, again, len(start)) / np.maximum(words, 1)
        own[:, -3] = np.log1p(size)
        own[:, -2] = np.minimum(size / np.maximum(words, 1), 40) / 10
        own[:, -1] = 1
        count = np.diff(np.searchsorted(start, ends))
        around = np.zeros((len(start), 3 * WIDTH), np.float32)
        around[:, :WIDTH] = own
        inner = np.ones(len(start), bool)
        inner[np.searchsorted(start, ends[:-1][count > 0])] = False
        around[1:, WIDTH:2 * WIDTH] = own[:-1] * inner[1:, None]
        around[:-1, 2 * WIDTH:] = own[1:] * inner[1:, None]
        return around, size, count


def marginals(unary: np.ndarray, count: np.ndarray, link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "good" per line, and expected label pairs, by the forward-backward recursion.

    ``unary`` is each line's score for "good" against "bad"; ``link`` the 2 x 2
    scores of neighbouring labels. All texts of a block advance together.
    """
    order = np.argsort(-count, kind="stable")
    begin, count = (np.cumsum(count) - count)[order], count[order]
    steps = int(count[0]) if len(count) else 0
    active = [int(np.searchsorted(-count, -t, side="left")) for t in range(steps)]
    emit = np.stack([np.zeros_like(unary), unary], 1).astype(np.float64)
    emit = np.exp(emit - emit.max(1, keepdims=True))
    pair = np.exp(link)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    for t in range(steps):
        at = begin[:active[t]] + t
        now = emit[at] if t == 0 else (ahead[at - 1] @ pair) * emit[at]
        ahead[at] = now / now.sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        at = begin[:active[t + 1]] + t
        now = (back[at + 1] * emit[at + 1]) @ pair.T
        back[at] = now / now.sum(1, keepdims=True)
    both = ahead * back
    good = both[:, 1] / both.sum(1)
    inner = np.ones(len(unary), bool)
    inner[begin[count > 0]] = False
    at = np.flatnonzero(inner)
    joint = ahead[at - 1][:, :, None] * pair * (back[at] * emit[at])[:, None, :]
    return good, (joint / joint.sum((1, 2), keepdims=True)).sum(0)


class LineModel:
    """The fitted field: line weights, label links and the score of a text without lines.

    Where the texts it learns from don't hold both labels, every text gets their share of good ones.
    """

    def __init__(self, features: np.ndarray, count: np.ndarray, label: np.ndarray, rounds: int = 150):
        self.empty = float(label.mean()) if len(label) else 0.5
        self.weight, self.link = np.zeros(3 * WIDTH), np.zeros((2, 2))
        self.learned = len(features) > 0 and label.min() != label.max()
        if not self.learned:
            return
        scale = features.std(0) + 1e-3
        x, y = features / scale, np.repeat(label, count)
        inner = np.repeat(np.maximum(count - 1, 0), 2).reshape(-1, 2) * np.stack([1 - label, label], 1)
        seen = np.diag(inner.sum(0))
        weight = np.concatenate([np.zeros(x.shape[1]), np.zeros(4)])
        first, second = np.zeros_like(weight), np.zeros_like(weight)
        for step in range(1, rounds + 1):
            good, pairs = marginals(x @ weight[:-4], count, weight[-4:].reshape(2, 2))
            slope = np.concatenate([x.T @ (y - good), (seen - pairs).ravel()]) / len(y) - 1e-3 * weight
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
            weight = weight + 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        self.weight, self.link = weight[:-4] / scale, weight[-4:].reshape(2, 2)

    def score(self, features: np.ndarray, size: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Length-weighted share of good lines per text."""
        if not self.learned:
            return np.full(len(count), self.empty)
        good, _ = marginals(features @ self.weight, count, self.link)
        text = np.repeat(np.arange(len(count)), count)
        total = np.bincount(text, size, len(count))
        share = np.bincount(text, good * size, len(count)) / np.maximum(total, 1)
        return np.clip(np.where(total > 0, share, self.empty), 0, 1)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCS) -> LineModel:
    """Fit the line model on up to ``rows`` labelled documents; only their line features reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = Lines()
        for block in text_blocks(batches, "text", BLOCK):
            features, _, count = lines.read(block.column("text"))
            cut = np.concatenate([[0], np.cumsum(count)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([features[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary()), block.column("label")],
                ["features", "label"])

    sample = training_texts(docs, labels, "quality", rows).mapInArrow(run, "features binary, label int").toArrow()
    raw = sample["features"].to_pylist()
    order = sorted(range(len(raw)), key=raw.__getitem__)
    features = np.frombuffer(b"".join([raw[i] for i in order]), np.float32).reshape(-1, 3 * WIDTH)
    count = np.array([len(raw[i]) // (12 * WIDTH) for i in order], np.int64)
    return LineModel(features, count, sample["label"].to_numpy()[order].astype(np.int64))


def score(docs: DataFrame, model: LineModel, text: str = "text", to: str = "score") -> DataFrame:
    """``docs`` without its text, with the quality score from 0 to 1 added."""
    kept = [c for c in docs.columns if c not in (text, to)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = Lines()
        for block in text_blocks(batches, text, BLOCK):
            found = model.score(*lines.read(block.column(text)))
            yield pa.RecordBatch.from_arrays([block.column(c) for c in kept] + [pa.array(found, pa.float64())], [*kept, to])

    return docs.select(*kept, text).mapInArrow(run, docs.select(*kept).withColumn(to, F.lit(0.0)).schema)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from ``labels.quality`` outside the held-out fifth.

    One row per row of ``documents``; a null text counts as empty.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, read_table(spark, base, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
