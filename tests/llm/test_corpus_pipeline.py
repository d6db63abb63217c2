"""The corpus stages on a few documents made up for the test."""

import random

import corpus_pipeline
from keyedflow.llm import bpe


def test_each_decision_takes_effect(spark, tables):
    rng = random.Random(9)
    plain = lambda n=40: " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))
    rude = [(i, plain() + " vilething nastything " + plain(5)) for i in range(120)]
    fine = [(i, plain()) for i in range(200, 400)]
    passage = plain(12)
    special = [(1000, fine[0][1]), (1001, plain() + " " + passage + " end"), (1002, plain() + " token=abcdefghijklmnop1"), (1003, None), (1004, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rude + fine + special],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, 1, 1) for i, _ in rude] + [(i, 1, 0) for i, _ in fine], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    base = tables(documents=docs, labels=labels, benchmark=items)
    out = corpus_pipeline.run(spark, base).collect()
    assert sorted(r.doc_id for r in out) == [i for i, _ in fine] + [1002, 1003, 1004]
    assert all(r.intact and r.n_tokens == len(r.ids) for r in out)
    ids = {r.doc_id: r.ids for r in out}
    ranks = {n: t for t, n in bpe.read_ranks(bpe.default_rank_file()).items()}
    assert b"".join(ranks[i] for i in ids[1002]).endswith(b" [secret]")


def test_stages_keep_the_columns(spark, tables):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    base = tables(labels=spark.createDataFrame([], "doc_id long, quality int, toxic int"),
                  benchmark=spark.createDataFrame([], "item_id long, text string"))
    for _, step in corpus_pipeline.STAGES[:-1]:
        out = step(spark, docs, base)
        assert out.columns == docs.columns and out.count() == 0


def test_a_task_holds_one_python_process_while_decoding(spark, capsys):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    out = corpus_pipeline.tokenize(spark, docs, "")
    out.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert all(r.intact for r in out.collect())
