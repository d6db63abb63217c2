"""Ranked search against scoring every document."""

import random
import re
from math import floor, log

import numpy as np
import pytest

from keyedflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, count=10):
    held = {i: terms_of(t) for i, t in docs}
    n_docs = sum(bool(t) for t in held.values())
    total = sum(map(len, held.values()))
    rows = []
    for item, text in items:
        scores = []
        for doc_id, words in held.items():
            score = 0
            for t in set(terms_of(text)):
                df, tf = sum(t in w for w in held.values()), words.count(t)
                if tf:
                    m = 10 + 90 * len(words) * n_docs // total
                    score += floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) * (1000000000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:count], 1)]
    return sorted(rows)


@pytest.mark.parametrize("points", [1 << 21, 40])
def test_results_equal_scoring_every_document(spark, points):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "ABC", "abc", "世界", "9"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40]))) for _ in range(150)]
    texts += [texts[3]] * 40 + [None, "", "...", "w1-w2_w3 " * 300]
    docs = [(i * 7 % 1000, t) for i, t in enumerate(texts)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 20)))) for i in range(12)]
    items += [(20, texts[3]), (21, None), (22, "?!"), (23, "absent"), (24, "absent w59 W1")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    found = ranked_search.search(table, spark.createDataFrame(items, "item_id int, text string"), points=points)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items)


def test_many_equal_documents_are_not_all_opened(monkeypatch):
    n = 1 << 14
    grid = ranked_search.Treap(np.zeros(n, np.int64), np.arange(n), np.full(n, 5), np.arange(n) * 3)
    opened = []
    partition = np.argpartition
    monkeypatch.setattr(np, "argpartition", lambda *a: opened.append(1) or partition(*a))
    score, doc_id = grid.best(np.array([0]), np.array([2]), 10)
    assert score.tolist() == [10] * 10 and doc_id.tolist() == list(range(0, 30, 3))
    assert len(opened) < 100


def test_empty_tables_and_rows_without_ids(spark, tables):
    docs = spark.createDataFrame([(1, "a b"), (None, "a a")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a"), ("x", "b"), (None, "b")], "item_id string, text string")
    base = tables(documents=docs, benchmark=items)
    rows = ranked_search.benchmark_matches(spark, base).collect()
    assert sorted((r.item_id or "", r.rank, r.doc_id) for r in rows) == [("", 1, 1), ("x", 1, 1)]
    assert ranked_search.benchmark_matches(spark, tables(documents=docs.limit(0), benchmark=items)).count() == 0
    assert ranked_search.benchmark_matches(spark, tables(documents=docs, benchmark=items.limit(0))).count() == 0
