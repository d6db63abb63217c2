"""Flat-array BPE against the tokenizers library, and exact round trips."""

import hashlib
import random
import time

import pytest

from keyedflow.llm import merge_rounds

# Made up for the test: special tokens, odd spacing, controls, long runs.
TEXTS = [
    None, "", " ", "   ", "a", "aaaaaaaaaaa", "  x  y ", "<|endoftext|>", " <|endoftext|> a<|endoftext|><|endoftext|>b ",
    "\x1c\x1d \x85 x y　z ᠎ q", "\0 a\0b \0", "\0<|endoftext|>", "中文字符测试" * 50, "it's we'll 's  's", "a\r\n\r\n b\t c",
    "é" * 31, "​  x", "🏳️‍🌈" * 5, "x" * 1001 + "ab" * 500, "1234567890" * 40,
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(merge_rounds.default_tokenizer_file())


def test_ids_and_texts_equal_the_library(spark, library):
    rng = random.Random(3)
    alphabet = ["a", "b", "The", "é", " ", " ", "  ", "\n", "'s", "9", ".", "世", "\t", "\x1d", "🙂", "<|endoftext|>", "ing"]
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    path = merge_rounds.default_tokenizer_file()
    rows = merge_rounds.decode(merge_rounds.encode(docs.repartition(3), path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == expected, repr(texts[r.doc_id])
        assert r.decoded == library.decode(expected, skip_special_tokens=False) == (texts[r.doc_id] or "")


def test_special_strings_can_be_plain_text(library):
    vocabulary = merge_rounds.Vocabulary.read(merge_rounds.default_tokenizer_file())
    ids, sizes = vocabulary.encode(["a <|endoftext|>", None, "b"], specials=False)
    assert 50256 not in ids and sizes[1:].tolist() == [0, 1] and vocabulary.decode(ids) == "a <|endoftext|>b"


def test_a_very_long_word_is_merged_quickly_and_right(library):
    vocabulary = merge_rounds.Vocabulary.read(merge_rounds.default_tokenizer_file())
    rng = random.Random(8)
    word = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200_000))
    began = time.process_time()
    ids, _ = vocabulary.encode([word])
    assert time.process_time() - began < 20
    assert ids.tolist() == library.encode(word, add_special_tokens=False).ids


def test_bytes_that_are_no_text_decode_to_the_replacement_mark(library):
    vocabulary = merge_rounds.Vocabulary.read(merge_rounds.default_tokenizer_file())
    ids, _ = vocabulary.encode(["é世a"])
    for part in (ids[:1], ids[1:], ids[1:3]):
        assert vocabulary.decode(part) == library.decode(part.tolist(), skip_special_tokens=False)


def test_the_whole_table_gets_one_row_per_document(spark, tables):
    docs = spark.createDataFrame([(1, "hi there", "x"), (2, None, "x"), (3, "", "x"), (1, "hi there", "y")],
                                 "doc_id long, text string, ids string")
    base = tables(documents=docs)
    rows = sorted(merge_rounds.round_trip_digests(spark, base).collect())
    none = hashlib.sha256(b"").hexdigest()
    assert [(r.doc_id, r.n_tokens) for r in rows] == [(1, 2), (1, 2), (2, 0), (3, 0)]
    assert rows[0].decoded_sha256 == hashlib.sha256(b"hi there").hexdigest()
    assert rows[2][2:] == rows[3][2:] == (none, none)
    assert merge_rounds.round_trip_digests(spark, tables(documents=docs.limit(0))).count() == 0
