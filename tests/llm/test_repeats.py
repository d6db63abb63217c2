"""Removed passages against a count of all windows of the texts."""

import hashlib
import random
from collections import Counter

from keyedflow.llm import repeats


def brute_force(texts, size):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + size] for b in bodies for i in range(len(b) - size + 1))
    out = []
    for b in bodies:
        gone = bytearray(len(b))
        for i in range(len(b) - size + 1):
            if seen[b[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        left = bytes(c for c, g in zip(b, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(b), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return out


def made_up_texts(size):
    rng = random.Random(7)
    fresh = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passages = [fresh(size + rng.choice([-1, 0, 1, 2, 30, 300])) for _ in range(8)]
    texts = [None, "", "short", "ab" * size, "x" * (size + 1), "x" * (size - 1), fresh(3 * size)]
    texts += [texts[-1]] * 2
    for _ in range(40):
        text = fresh(rng.randint(0, 80))
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            cut = rng.randint(0, len(p) // 3)
            text += p[cut:len(p) - rng.randint(0, 5)] + fresh(rng.randint(0, 40))
        texts.append(text)
    return texts


def test_removed_bytes_equal_a_count_of_all_windows(spark, tables):
    for size in (400, 12):
        texts = made_up_texts(size)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
        found = {bytes(r.key): r for r in repeats.without_repeats(docs, size).collect()}
        for text, (_, removed, spans, left) in zip(texts, brute_force(texts, size)):
            r = found.get(hashlib.md5((text or "").encode()).digest())
            assert (removed, spans) == ((r.n_removed, r.n_spans) if r else (0, 0)), text
            assert not r or hashlib.sha256(bytes(r.kept)).hexdigest() == left


def test_report_of_odd_tables(spark, tables):
    texts = made_up_texts(400)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[6], "y"), (6, texts[6], "x"), (6, texts[20], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    expected = brute_force([t for _, t, _ in rows], 400)
    got = repeats.repeat_report(spark, tables(documents=docs)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(r[0], *e) for r, e in zip(rows, expected)], key=str)
    assert repeats.repeat_report(spark, tables(documents=docs.limit(0))).count() == 0


def test_windows_are_compared_without_being_written(spark, monkeypatch):
    written, stage = {}, repeats.stage

    def noted(df, name):
        out = stage(df, name)
        written[name] = out.count()
        return out

    monkeypatch.setattr(repeats, "stage", noted)
    texts = made_up_texts(400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert repeats.without_repeats(docs).count() > 20
    # one row per run of windows at most, and never one per byte
    assert max(written.values()) < sum(len(t or "") for t in texts) / 20


def test_only_texts_and_one_list_per_text_are_written(spark, monkeypatch):
    written, stage = {}, repeats.stage

    def noted(df, name):
        out = stage(df, name)
        written[name] = out.count()
        return out

    monkeypatch.setattr(repeats, "stage", noted)
    texts = made_up_texts(400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert repeats.without_repeats(docs).count() > 20
    assert max(written.values()) <= len(texts)
