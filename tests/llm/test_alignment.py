"""Token alignment against a plain comparison of byte ranges."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyedflow.llm import alignment, merge_rounds


def plain_groups(ends_a, ends_b):
    both = sorted(set(ends_a) & set(ends_b))
    return [(sum(e <= x for e in ends_a), sum(e <= x for e in ends_b)) for x in both]


@pytest.mark.parametrize("seed", range(30))
def test_groups_end_where_both_sides_do(seed):
    rng = random.Random(seed)
    last = rng.choice([1, 5, 60, 400])
    share = rng.choice([0.05, 0.5, 0.95])
    common = {x for x in range(1, last) if rng.random() < share}
    a, b = (sorted(common | {x for x in range(1, last) if rng.random() < 0.1} | {last}) for _ in range(2))
    cut_a, cut_b = alignment.align(np.array(a), np.array(b))
    assert list(zip(cut_a.tolist(), cut_b.tolist())) == plain_groups(a, b)


def expected(texts):
    """Links of every text by comparing all byte ranges, with the public libraries' tokens."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(merge_rounds.default_tokenizer_file())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECE_FILE))
    byte_of = {c: b for b, c in enumerate(merge_rounds.byte_letters())}
    rows, seen = [], defaultdict(int)
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            rows.append((0, 0, 0, Counter(), ""))
            continue
        ends_a, ends_b = np.cumsum(list(map(len, bytes_a))).tolist(), np.cumsum(list(map(len, bytes_b))).tolist()
        links = Counter((a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                        if max(([0] + ends_a)[i], ([0] + ends_b)[j]) < min(ends_a[i], ends_b[j]))
        groups, x, y = [], 0, 0
        for p, q in plain_groups(ends_a, ends_b):
            groups.append(",".join(map(str, a[x:p])) + "|" + ",".join(map(str, b[y:q])))
            x, y = p, q
        for pair in links:
            seen[pair] += 1
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = defaultdict(int)
    for (x, _), n in seen.items():
        most[x] = max(most[x], n)
    return [(n_a, n_b, n_groups, links.total(), sum(k for p, k in links.items() if seen[p] == most[p[0]]),
             sum(k * seen[p] for p, k in links.items()), digest) for n_a, n_b, n_groups, links, digest in rows]


@pytest.mark.parametrize("sent_pairs", [1 << 20, 5])
def test_links_equal_a_comparison_of_all_ranges(spark, sent_pairs):
    # Made up for the test: odd spacing, special tokens' strings, the space mark, bytes without a piece.
    rng = random.Random(4)
    words = ["the", "cat", "isn't", "naïve", "世界", "🙂", " ", "\n", "  ", "<|endoftext|>", "<s>", "1234", "tionation", "\t", "end."]
    texts = [None, "", " ", "a", "a  b", " lead", "trail ", "a▁b", "▁", "x\0y", "one \n two"]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(60)]
    texts += texts[20:30]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, n_a string, key int")
    found = alignment.link_tokens(docs.repartition(3), merge_rounds.default_tokenizer_file(),
                                  os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECE_FILE), sent_pairs=sent_pairs)
    assert found.columns == ["doc_id", "key", *alignment.RESULTS]
    rows = sorted(found.collect())
    for row, text, wanted in zip(rows, texts, expected(texts), strict=True):
        assert tuple(row)[2:] == wanted, repr(text)


def test_an_empty_table_gives_no_rows(spark, tables):
    base = tables(documents=spark.createDataFrame([], "doc_id long, text string"))
    assert alignment.token_links(spark, base).count() == 0
