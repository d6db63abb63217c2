"""Byte-level BPE against the tiktoken library, and exact round trips."""

import hashlib
import random

import pytest

from keyedflow.llm import bpe

# Made up for the test: odd spacing, controls, marks, long runs.
TEXTS = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "The cat's hat, isn't it?", "a  b", "a \n b\n\n c ", "x\x1cy \x1f z\x85w",
    "été 12３ ½ Ⅷ — naïve", "你好，世界 🙂🙂 é", "tab\tsep \t mixed", " nb 　wide", "a​b ᠎ c", "!!! ??? ...",
    "<|endoftext|> plain", "z" * 5000, "ab" * 700 + " " + "é" * 900, " " * 300 + "end", "1234567890" * 40,
]


@pytest.fixture(scope="module")
def reference():
    import tiktoken

    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(bpe.default_rank_file()), special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, reference):
    rng = random.Random(5)
    alphabet = ["a", "b", "The", "é", " ", " ", "  ", "\n", "'s", "9", ".", "世", "\t", "\x1d", " ", "🙂", "ß"]
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rank_file = bpe.default_rank_file()
    rows = bpe.decode(bpe.encode(docs.repartition(3), rank_file), rank_file).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == reference.encode_ordinary(text), repr(text)
        assert bytes(r.decoded) == text.encode()


def test_long_words_take_the_same_merges():
    ranks = bpe.read_ranks(bpe.default_rank_file())
    merger = bpe.Merger(ranks)
    rng = random.Random(1)
    words = ["".join(rng.choices("theanouiér", k=rng.randint(2, 60))).encode() for _ in range(300)]
    found = merger.encode_words(words)
    for i, word in enumerate(words):
        if word not in ranks:
            assert found.take([i])[0].tolist() == bpe.merge_long_word(word, ranks).tolist()


def test_a_full_memory_keeps_its_first_half_and_stays_right(monkeypatch, reference):
    monkeypatch.setattr(bpe, "KEPT_WORDS", 50)
    monkeypatch.setattr(bpe, "KEPT_LETTERS", 4)
    table = bpe.Memory(bpe.read_ranks(bpe.default_rank_file())).words
    rng = random.Random(2)
    for _ in range(12):
        texts = [" ".join("".join(rng.choices("thé9.", k=rng.randint(1, 5))) for _ in range(12)) for _ in range(5)]
        assert table.encode(texts).to_pylist() == [reference.encode_ordinary(t) for t in texts]
        assert len(table.number) <= 50 + 120 and max(map(len, table.number)) <= 4
        assert len(table.ids.size) == len(table.number)


def test_digests_of_odd_tables(spark, tables, reference):
    docs = spark.createDataFrame([(1, None, "x"), (None, "a b", "y"), (1, "a b", None), (1, "a b", None)],
                                 "doc_id long, text string, ids string")
    rows = bpe.token_digests(spark, tables(documents=docs)).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    ids = reference.encode_ordinary("a b")
    full = (len(ids), sha(",".join(map(str, ids))), sha("a b"))
    assert sorted(map(tuple, rows), key=str) == sorted([(1, 0, sha(""), sha("")), (None, *full), (1, *full), (1, *full)], key=str)
    assert bpe.token_digests(spark, tables(documents=docs.limit(0))).count() == 0


def test_ids_outside_the_vocabulary_are_refused(spark):
    from pyspark.errors import PySparkException

    bad = spark.createDataFrame([([60000],)], "ids array<int>")
    with pytest.raises(PySparkException):
        bpe.decode(bad, bpe.default_rank_file()).collect()
