"""Benchmark windows in documents against a search for every window."""

import hashlib
import random
import re

from keyedflow.llm import contamination


def words(text):
    return [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))]


def brute_force(text, items):
    tokens, hit, met = words(text), set(), set()
    for item, body in items:
        w = words(body)
        for i in range(max(1, len(w) - 9) if w else 0):
            part = w[i:i + 10]
            for s in range(len(tokens) - len(part) + 1):
                if tokens[s:s + len(part)] == part:
                    hit |= set(range(s, s + len(part)))
                    met.add(item)
    ids = sorted(str(i) for i in met if i is not None)
    return len(tokens), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)


def test_words_equal_a_search_for_every_window(spark, tables, monkeypatch):
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "of", "the", "Été", "x9", "rare", "word", "世界", "a", "b"])
    items = [(10, "One, two! THREE"), (9, None), (2, ""), (2, "the"), (None, "lonely item text"), (11, " ".join(word() for _ in range(30)))]
    items += [(i, " ".join(word() for _ in range(rng.randint(8, 25)))) for i in range(20, 30)] + [(21, "the the the")]
    texts = [None, "", "...", "one two three", "one-two\tthree four one two three", "the", "lonely item text", "ONE TWO"]
    for _ in range(60):
        body = [word() for _ in range(rng.randint(0, 30))]
        source = words(rng.choice(items)[1])
        at = rng.randint(0, max(0, len(source) - 12))
        texts.append(" ".join(body + [w.decode() for w in source[at:at + rng.randint(5, 14)]] + body[:5]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[3], 1), (3, texts[3], 1)], "doc_id long, text string, _hits int")
    base = tables(documents=docs.repartition(3), benchmark=spark.createDataFrame(items, "item_id long, text string"))
    for limit in (8 << 20, 100):
        monkeypatch.setattr(contamination.item_blocks, "__defaults__", (limit,))
        for r in contamination.contamination_report(spark, base).collect():
            assert tuple(r)[1:] == brute_force(texts[3 if r.doc_id is None else r.doc_id], items), r.doc_id


def test_empty_tables_and_filtering(spark, tables):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    got = contamination.contamination_report(spark, tables(documents=docs, benchmark=none)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in got) == [(1, 11, 0), (2, 0, 0)]
    item = spark.createDataFrame([(5, "b c d e f g h i j k")], "item_id long, text string")
    kept = contamination.without_benchmark(docs, item)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [2]
    assert contamination.contamination_report(spark, tables(documents=docs.limit(0), benchmark=item)).count() == 0
