"""Toxic passages as maximal scoring segments of token log-odds.

Each word gets the log-odds of standing in a toxic rather than a clean
document, under a Dirichlet prior in proportion to its overall frequency and
less its standard error. Only words whose log-odds are several standard errors
above zero count; every other word costs a little. One linear scan then finds all maximal scoring segments
of a text. Extreme-value theory tells how high a segment may score by chance in
a text of that length; how far the strongest segment lies above it, plus what
further segments add, is the text's evidence, which a logistic curve turns into
a score from 0 to 1.

Both are fitted on a bounded sample of labelled documents (``TRAINING_DOCS``),
one of each group of copies: the word table on three quarters of it and the
curve on the rest, whose words the table has not seen. A text without words
has less evidence than any other.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.labelled import held_out, training_texts
from keyedflow.llm.near_text import BLOCK, SHINGLE_WORDS, Shingler
from keyedflow.llm.tables import stage, text_blocks
from keyedflow.session import read_table

TRAINING_DOCS = 40_000
PRIOR_DOCS = 100.0
SURE_ERRORS = 3.5
LEAST_GAIN = 1.0
STEP_COST = 0.35
THRESHOLD = 0.5
# The evidence of a text without words; that of others is at least minus the logarithm of their length.
NO_WORDS = -50.0

# ASCII characters other than letters part words.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return text.lower().encode().translate(LETTERS).split() if text else []


def segments(at: list[int], gain: list[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)`` of a token sequence in one pass.

    ``at`` holds the positions of the tokens with a positive ``gain``; every
    other token counts ``-cost``.
    """
    found: list = []  # first, last, total before the segment, total after it, its last lower left neighbour
    total, last = 0.0, -1
    for i, g in zip(at, gain):
        total -= cost * (i - last - 1)
        first, left, total = i, total, total + g
        last, right = i, total
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= left:
                k = found[k][4]
            if k < 0 or found[k][3] >= right:
                found.append((first, i, left, right, k))
                break
            first, left = found[k][0], found[k][2]
            del found[k:]
    return [(a, b, right - left) for a, b, left, right, _ in found]


class ToxicWords:
    """Word gains with the rate of chance segments and the curve from evidence to score."""

    def __init__(self, gain: dict[bytes, float], rate: float, curve: tuple[float, float]):
        self.gain, self.rate, self.curve = gain, rate, curve

    def passages(self, tokens: list[bytes]) -> list[tuple[int, int, float]]:
        """Segments ``(first, last, evidence)`` in word positions, the strongest first; above 0 is significant."""
        gain = self.gain
        at = [i for i, w in enumerate(tokens) if w in gain]
        chance = math.log(len(tokens) + 1)
        found = segments(at, [gain[tokens[i]] for i in at], STEP_COST)
        return sorted(((a, b, self.rate * s - chance) for a, b, s in found), key=lambda p: -p[2])

    def evidence(self, text: str | None) -> float:
        """The strongest passage's evidence, plus that of all further significant ones."""
        tokens = words(text)
        if not tokens:
            return NO_WORDS
        first, *rest = self.passages(tokens) or [(0, 0, -math.log(len(tokens) + 1))]
        return first[2] + sum(e for _, _, e in rest if e > 0)

    def score(self, evidence: float) -> float:
        a, b = self.curve
        return 1 / (1 + math.exp(-min(max(a + b * evidence, -30), 30)))


def log_odds(counts: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Words that speak for toxicity, from their document counts in either class."""
    total = toxic + clean
    prior = PRIOR_DOCS * (F.col("toxic") + F.col("clean")) / total
    inside, outside = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(inside / (toxic + PRIOR_DOCS - inside + 1)) - F.log(outside / (clean + PRIOR_DOCS - outside + 1))
    error = F.sqrt(1 / inside + 1 / outside)
    return counts.withColumn("gain", odds - error).where((odds > SURE_ERRORS * error) & (odds - error > LEAST_GAIN))


def one_of_each_copy(sample: DataFrame) -> DataFrame:
    """One text of those that share their least word shingle.

    Near-copies mostly do. Without this, each word of an often copied text
    would seem well supported.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(SHINGLE_WORDS)
        for block in text_blocks(batches, "text", BLOCK):
            least = [int(s[0]) >> 1 if len(s) else 0 for s in shingler.sets(block.column("text"))]
            yield pa.RecordBatch.from_arrays([block.column("text"), block.column("label"), pa.array(least, pa.int64())], ["text", "label", "least"])

    return sample.mapInArrow(run, "text string, label int, least long").dropDuplicates(["least"]).drop("least")


def chance_rate(gain: np.ndarray, share: np.ndarray) -> float:
    """The rate at which high segment scores become rare in clean text.

    It solves ``sum(share * exp(rate * score)) = 1`` over the clean words' scores.
    """
    low, high = 0.05, 3.0
    for _ in range(50):
        rate = (low + high) / 2
        mean = float(share @ np.exp(rate * gain)) + (1 - share.sum()) * math.exp(-rate * STEP_COST)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return low


def logistic_curve(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the label's log-odds in the evidence, by Newton's method."""
    x = np.stack([np.ones_like(evidence), evidence], 1)
    w = np.array([-2.0, 0.5])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (label - p) - 0.5 * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2)
        w = np.clip(w + np.clip(np.linalg.solve(bend, slope), -2, 2), -15, 15)
    return float(w[0]), max(float(w[1]), 1e-3)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCS) -> ToxicWords:
    """Fit the word table and the curve on up to ``rows`` labelled documents."""
    chosen = stage(one_of_each_copy(training_texts(docs, labels, "toxic", rows)), "toxic_sample")
    rest = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    sample = chosen.where(~rest)
    size = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        return ToxicWords({}, 1.0, (30.0 if toxic else -30.0, 1e-3))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter(), Counter(), Counter()

        def flush() -> pa.RecordBatch:
            every = list(set(held[0]) | set(held[1]))
            columns = [pa.array(every, pa.binary())] + [pa.array([c[w] for w in every], pa.int64()) for c in held]
            for c in held:
                c.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "clean", "toxic", "uses"])

        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                tokens = words(text)
                held[1 if label else 0].update(set(tokens))
                if not label:
                    held[2].update(tokens)
                if len(held[0]) > 300_000:
                    yield flush()
        yield flush()

    counts = stage(sample.mapInArrow(count, "word binary, clean long, toxic long, uses long")
                   .groupBy("word").agg(*[F.sum(c).alias(c) for c in ("clean", "toxic", "uses")]), "word_counts")
    table = log_odds(counts, toxic, clean).select("word", "gain", "uses").toArrow()
    every = counts.agg(F.sum("uses")).first()[0] or 1
    gain = table["gain"].to_numpy()
    model = ToxicWords(dict(zip(table["word"].to_pylist(), gain.tolist())),
                       chance_rate(gain, table["uses"].to_numpy() / every), (0.0, 1.0))
    seen = evidence(chosen.where(rest), model).where(F.col("evidence") > NO_WORDS).groupBy(F.round("evidence", 1).alias("e"), "label").count().toArrow()
    n = seen["count"].to_numpy()
    model.curve = logistic_curve(np.repeat(seen["e"].to_numpy(), n), np.repeat(seen["label"].to_numpy(), n))
    return model


def evidence(docs: DataFrame, model: ToxicWords, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``evidence`` and ``score`` added."""
    kept = [c for c in docs.columns if c not in (text, "evidence", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.evidence(t) for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(found, pa.float64()), pa.array(map(model.score, found), pa.float64())],
                [*kept, "evidence", "score"])

    return docs.select(*kept, text).mapInArrow(run, docs.select(*kept).withColumns({"evidence": F.lit(0.0), "score": F.lit(0.0)}).schema)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels.toxic`` outside the held-out fifth.

    One row per row of ``documents``; a null or empty text has no evidence and
    gets the lowest score.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = evidence(docs, train(docs, read_table(spark, base, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score as toxic. Columns are those of ``docs``."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return evidence(rows, train(docs, labels)).where(F.col("score") < THRESHOLD).select("row.*")
