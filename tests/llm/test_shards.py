"""Jump hashing against its definition, and numbering without gaps."""

import random
import zlib
from collections import Counter

import numpy as np

from keyedflow.llm import shards


def one_key(key, n):
    """The published loop, on Python integers."""
    key, b, j = key % 2**64, -1, 0
    while j < n:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return b


def test_equals_the_published_loop():
    rng = random.Random(3)
    keys = [0, 1, -1, 2**63 - 1, -2**63] + [rng.randrange(-2**63, 2**63) for _ in range(2000)]
    for n in (1, 2, 24, 25):
        assert shards.jump(np.array(keys), n).tolist() == [one_key(k, n) for k in keys]


def test_documents_fill_shards_without_gaps(spark, tables):
    texts = [None, "", "é", "a" * 100]
    rows = [(i if i % 50 else 7, texts[i % 4], "x") for i in range(3000)] + [(None, "n", "y")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(5)
    got = shards.document_shards(spark, tables(documents=docs)).collect()
    assert len(got) == len(rows)
    size = lambda t: len((t or "").encode())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, size(t) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.doc_id, r.shard) for r in got}) == len({r.doc_id for r in got})
    assert shards.document_shards(spark, tables(documents=docs.limit(0))).count() == 0


def test_numbering_across_pieces(spark):
    rows = spark.range(1000).selectExpr("id", "id % 3 as g")
    got = shards.numbered(rows, "g", piece_rows=7).collect()
    for g in range(3):
        assert sorted(r.slot for r in got if r.g == g) == list(range(sum(r.g == g for r in got)))
