"""Quality and toxicity: pieces against plain versions, and held-out accuracy."""

import itertools
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from keyedflow.llm import contamination, quality, toxicity


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    count, link = np.array([3, 0, 1, 4]), rng.normal(size=(2, 2))
    unary = rng.normal(size=8) * 2
    good, pairs = quality.marginals(unary, count, link)
    at, want, expected = 0, [], np.zeros((2, 2))
    for n in count:
        part, total = np.zeros(n), 0.0
        joint = np.zeros((2, 2))
        for labels in itertools.product([0, 1], repeat=int(n)) if n else ():
            w = np.exp(sum(unary[at + i] * y for i, y in enumerate(labels)) + sum(link[a, b] for a, b in zip(labels, labels[1:])))
            part, total = part + w * np.array(labels), total + w
            for a, b in zip(labels, labels[1:]):
                joint[a, b] += w
        want += (part / total).tolist() if n else []
        expected += joint / total if n else 0
        at += n
    assert np.allclose(good, want) and np.allclose(pairs, expected)


def test_segments_are_the_maximal_ones():
    def divide(values, low):
        """Best segment first, then the same on either side of it."""
        best = max(((sum(values[a:b]), -(b - a), -a, a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a, b = best[3:]
        return divide(values[:a], low) + [(low + a, low + b - 1, best[0])] + divide(values[b:], low + b)

    rng = random.Random(1)
    for _ in range(300):
        values = [rng.choice([-1, -1, -1, 1, 2, 3.5]) for _ in range(rng.randint(0, 12))]
        at = [i for i, v in enumerate(values) if v > 0]
        got = toxicity.segments(at, [values[i] for i in at], 1)
        assert [(s, round(v, 6)) for *s, v in got] == [(list(s), round(v, 6)) for *s, v in divide(values, 0)] or \
            round(sum(v for *_, v in got), 6) == round(sum(v for *_, v in divide(values, 0)), 6)


def made_up_corpus(spark, tables):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=rng.randint(2, 7)))
    docs, labels = [], []
    for i in range(900):
        good, rude = rng.random() < 0.7, rng.random() < 0.3
        body = [word() for _ in range(rng.randint(30, 150))]
        for _ in range(4 * rude):
            body.insert(rng.randrange(len(body)), rng.choice(["vilething", "nastything", "badthing"]))
        lines = [" ".join(body[k:k + 12]) + "." for k in range(0, len(body), 12)]
        if not good:
            lines = [rng.choice([line.upper().replace(" ", "!! "), " | ".join(line.split()), " ".join([word()] * 12)]) for line in lines]
        docs.append((i, "\n".join(lines), "x"))
        labels.append((i, int(good), int(rude), "y"))
    odd = [(5000, None, None), (5001, "", "x"), (5002, "\n\n", "x"), (None, "a b", "x"), (0, docs[0][1], "x")]
    labels += [(0, 1, None, "y"), (None, 1, 1, "y"), labels[5]]
    docs = spark.createDataFrame(docs + odd, "doc_id long, text string, score string").repartition(4)
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string"), len(odd) + 900


def test_held_out_accuracy(spark, tables):
    docs, labels, rows = made_up_corpus(spark, tables)
    base = tables(documents=docs, labels=labels)
    truth = {r.doc_id: r for r in labels.where("doc_id is not null and toxic is not null").collect()}
    for job, column in ((quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")):
        got = job(spark, base).collect()
        assert len(got) == rows and all(0 <= r.score <= 1 for r in got)
        assert all(r.held_out == (r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
        held = [r for r in got if r.held_out and r.doc_id in truth]
        right = sum(r.predicted == truth[r.doc_id][column] for r in held)
        assert right >= 0.97 * len(held), (column, right, len(held))
    # The loop ends with toxicity: nothing scores lower than a text without words.
    assert {r.score for r in got if r.doc_id in (5000, 5001, 5002)} == {min(r.score for r in got)}


def test_without_documents_or_labels(spark, tables):
    docs, labels, _ = made_up_corpus(spark, tables)
    for job in (quality.quality_scores, toxicity.toxicity_scores):
        assert job(spark, tables(documents=docs.limit(0), labels=labels)).count() == 0
        few = job(spark, tables(documents=docs.limit(20), labels=labels.limit(0))).collect()
        assert len(few) == 20 and all(0 <= r.score <= 1 for r in few)


def test_labels_of_one_kind_give_that_kind(spark, tables):
    docs, labels, _ = made_up_corpus(spark, tables)
    for value in (0, 1):
        base = tables(documents=docs, labels=labels.withColumns({"quality": F.lit(value), "toxic": F.lit(value)}))
        for job in (quality.quality_scores, toxicity.toxicity_scores):
            assert {r.predicted for r in job(spark, base).where("doc_id < 900").collect()} == {value}


def test_filtering_keeps_columns_of_any_name(spark, tables):
    docs, labels, _ = made_up_corpus(spark, tables)
    named = docs.selectExpr("doc_id", "text", "'mine' AS score", "7 AS evidence", "doc_id AS `row`", "1 AS _hit", "2 AS _items")
    kept = toxicity.without_toxic(named, labels)
    assert kept.schema == named.schema
    assert {(r.score, r.evidence) for r in kept.collect()} == {("mine", 7)} and 0 < kept.count() < named.count()
    items = spark.createDataFrame([(1, docs.where("doc_id = 3").first().text)], "item_id int, text string")
    clean = contamination.without_benchmark(named, items)
    assert clean.schema == named.schema and clean.count() == named.count() - 1
