"""Near-copy groups against a comparison of all pairs."""

import random

from keyedflow.llm import near_text
from keyedflow.llm.grouping import components


def shingles(text):
    words = [bytes(w) for w in (text or "").encode().lower().split()]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[k][0] for k in range(len(rows)) if group[k] == group[i] and rows[k][0] is not None]
        least = min(ids) if ids and sets[i] else doc_id
        out.append((doc_id, len(sets[i]), least, doc_id is not None and doc_id == least))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgé", k=rng.randint(2, 5)))
    rows = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "One two"), (1004, "one  TWO"), (1005, "one two three"),
            (1006, "É x"), (1007, "é x"), (1008, "a b"), (None, "one two"), (1003, "other words here now then again")]
    n = 0
    for length in (6, 9, 20, 60, 200, 400):
        base = [word() for _ in range(length)]
        for edits in (0, 0, 1, 1, 2, 3, 4, 8, length // 25, length // 20):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(length)] = word()
            rows.append((n, " ".join(copy)))
            n += 1
    return rows


def test_groups_equal_a_comparison_of_all_pairs(spark, tables):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, size int")
    got = near_text.near_copy_report(spark, tables(documents=docs.repartition(3))).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows)


def test_large_groups_are_spread_over_tiles(spark, tables, monkeypatch):
    monkeypatch.setattr(near_text, "TILE_ROWS", 3)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_text.near_copy_report(spark, tables(documents=docs)).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows)


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "same text of six words here", "b"), (2, "same text of six words here", "a"), (2, "same text of six words here", "a"),
            (9, None, "c"), (8, "", "c"), (None, "only without any id at all", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = near_text.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 2, 8, 9]
    assert near_text.one_per_group(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5, 5)]
    links = spark.createDataFrame(chain, "a long, b long").repartition(7)
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 301)}, **{1000 + i: 1000 for i in range(1, 200)}}
