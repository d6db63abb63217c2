"""Aligning two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Both token sequences of a text are given by the byte offsets where tokens end.
Where both have an end, one group of tokens stops and the next begins. Most
groups hold one token of each side, so :func:`align` compares the two lists of
ends at the present shift between their indexes, in steps that double as long as
they agree. It thus jumps over one-to-one stretches, settles the group where they
differ token by token, and goes on with the new shift.

:func:`link_tokens` applies this to a table of texts, and counts for every pair
of ids that ever overlap in how many texts they do.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.merge_rounds import BLOCK_BYTES, Vocabulary, default_tokenizer_file, group_sums
from keyedflow.llm.tables import stage, text_blocks
from keyedflow.session import read_table

PIECE_FILE = "piece_bpe_32k.model"

# A single space between characters that are no space: both tokenizers begin a new token there.
BOTH_CUT = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")

# So many of the most frequent id pairs are sent to every task (17 bytes each); links of rarer pairs are joined.
SENT_PAIRS = 1 << 20
PAIRS_PER_COUNT = 1 << 22


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of two token sequences over the same bytes: how many tokens of either side lie before each group's end.

    ``ends_a`` and ``ends_b`` are rising byte offsets with the same last value.
    """
    a, b = ends_a.tolist(), ends_b.tolist()
    begins, stops, shifts, resumes = [], [], [], []
    i = j = 0
    while i < len(a):
        begins.append(i)
        step, growing = 1, True
        while step:
            if a[i:i + step] == b[j:j + step]:
                i, j = i + step, j + step
            else:
                growing = False
            step = step * 2 if growing and i < len(a) else step // 2
        i, j = min(i, len(a)), min(j, len(b))
        stops.append(i)
        shifts.append(j - i)
        if i < len(a):
            x, y = a[i], b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                else:
                    j += 1
                    y = b[j]
            i, j = i + 1, j + 1
        resumes.append(j)
    # A one-to-one stretch ends a group with each token; the group after it ends where the next stretch begins.
    begin, stop = np.array(begins, np.int64), np.array(stops, np.int64)
    after = np.append(begin[1:], len(a))
    size = stop - begin + (after > stop)
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    cut_a = np.repeat(begin, size) + place + 1
    cut_b = cut_a + np.repeat(np.array(shifts, np.int64), size)
    odd = np.cumsum(size)[after > stop] - 1
    cut_a[odd], cut_b[odd] = after[after > stop], np.array(resumes, np.int64)[after > stop]
    return cut_a, cut_b


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indexes of every two tokens that share a byte: one such pair stops wherever a token of either side ends."""
    stops = np.union1d(ends_a, ends_b)
    return np.searchsorted(ends_a, stops), np.searchsorted(ends_b, stops)


@dataclass(frozen=True)
class Pieces:
    """A sentencepiece model, given as the content of its file."""

    model: bytes

    @staticmethod
    def read(path: str) -> "Pieces":
        with open(path, "rb") as f:
            return Pieces(f.read())

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tokens(self) -> list[bytes]:
        """The bytes of each piece."""
        names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        return [bytes([int(n[3:5], 16)]) if self.processor.is_byte(i) else n.replace("▁", " ").encode()
                for i, n in enumerate(names)]

    @cached_property
    def stays_between_spaces(self) -> bool:
        """Whether no piece goes on beyond a space that follows other characters."""
        return not any(re.search("[^▁]▁", self.processor.id_to_piece(i)) for i in range(self.processor.get_piece_size()))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has."""
        found = self.processor.encode(texts, num_threads=1)
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(size.sum())), size


class Linker:
    """Aligns blocks of texts; each distinct stretch between two sure cuts is aligned once per block."""

    def __init__(self, first: Vocabulary, second: Pieces):
        self.first, self.second = first, second
        self.length_a = np.array(list(map(len, first.tokens)), np.int64)
        self.length_b = np.array(list(map(len, second.tokens)), np.int64)
        # Every id as text with what may follow it: more tokens of its side, or the end of them in the group.
        self.marks = [f"{i}{mark}" for side, marks in ((self.length_a, ",|"), (self.length_b, ",;"))
                      for mark in marks for i in range(len(side))]
        self.cut = BOTH_CUT.split if second.stays_between_spaces else lambda text: [text]

    def stretches(self, texts: list[str]) -> dict[str, np.ndarray | list[str]]:
        """Groups and links of every text on its own; ``whole`` is false where the bytes of a side differ from it."""
        spaced = [" " + t for t in texts]
        ids_a, size_a = self.first.encode(spaced, specials=False)
        ids_b, size_b = self.second.encode(texts)
        body_b, edge = b"".join(map(self.second.tokens.__getitem__, ids_b.tolist())), np.concatenate([[0], np.cumsum(size_b)])
        end_b = np.concatenate([[0], np.cumsum(self.length_b[ids_b])])[edge].tolist()
        whole = np.array([body_b[x:y] == t.encode() for x, y, t in zip(end_b, end_b[1:], spaced)], bool)
        keep_a, keep_b = np.repeat(whole, size_a), np.repeat(whole, size_b)
        ids_a, ids_b, size_a, size_b = ids_a[keep_a], ids_b[keep_b], size_a * whole, size_b * whole

        ends = np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b])
        cut_a, cut_b = align(*ends)
        link_a, link_b = overlaps(*ends)
        last = np.cumsum(size_a)
        groups = np.diff(np.searchsorted(cut_a, last, side="right"), prepend=0)
        links = np.diff(np.searchsorted(link_a, last), prepend=0)
        return {"whole": whole, "n_a": size_a, "n_b": size_b, "n_groups": groups, "n_links": links,
                "pairs": ids_a[link_a].astype(np.int64) * len(self.length_b) + ids_b[link_b],
                "written": self.written_groups(ids_a, ids_b, cut_a, cut_b, size_a + size_b)}

    def written_groups(self, ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2;``; ``sizes`` are the texts' tokens of both sides."""
        count_a, count_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
        item = np.empty(len(ids_a) + len(ids_b), np.int64)
        at_a = np.arange(len(ids_a)) + np.repeat(cut_b - count_b, count_a)
        at_b = np.arange(len(ids_b)) + np.repeat(cut_a, count_b)
        item[at_a], item[at_b] = ids_a, ids_b + 2 * len(self.length_a)
        item[at_a[cut_a - 1]] += len(self.length_a)
        item[at_b[cut_b - 1]] += len(self.length_b)
        parts, edge = list(map(self.marks.__getitem__, item.tolist())), np.cumsum(sizes).tolist()
        return ["".join(parts[x:y]) for x, y in zip([0, *edge], edge)]

    def link(self, texts: list[str | None]) -> pa.RecordBatch:
        """Per text: numbers of tokens, groups and links, a digest of the groups, and its distinct id pairs with their numbers."""
        cut = [self.cut(t) if t else [] for t in texts]
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        found = pa.array(chain.from_iterable(cut), pa.large_string(), size=int(counts.sum())).dictionary_encode()
        one = self.stretches(found.dictionary.to_pylist())
        which = found.indices.to_numpy()
        whole = group_sums(~one["whole"][which], counts) == 0
        used = which[np.repeat(whole, counts)]
        counts *= whole
        out = {c: group_sums(one[c][used], counts) for c in ("n_a", "n_b", "n_groups", "n_links")}

        written, digests, at = list(map(one["written"].__getitem__, used.tolist())), [], 0
        for n in counts.tolist():
            digests.append(sha256("".join(written[at:at + n])[:-1].encode()).hexdigest() if n else "")
            at += n

        length = one["n_links"][used]
        begin = (np.cumsum(one["n_links"]) - one["n_links"])[used]
        pairs = one["pairs"][np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())]
        bits = (len(self.length_a) * len(self.length_b)).bit_length()
        code = np.repeat(np.arange(len(texts)) << bits, out["n_links"]) | pairs
        code.sort()
        fresh = np.flatnonzero(np.diff(code, prepend=-1))
        text, pairs = code[fresh] >> bits, code[fresh] & ((1 << bits) - 1)
        edge = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
        times = np.diff(fresh, append=len(code)).astype(np.int32)
        return pa.RecordBatch.from_pydict({
            **out, "groups_sha256": digests, "pairs": pa.ListArray.from_arrays(edge, pa.array(pairs)),
            "times": pa.ListArray.from_arrays(edge, pa.array(times))})


MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RESULTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def pair_counts(linked: DataFrame, second_size: int) -> DataFrame:
    """``(pair, n, best)``: in how many texts each id pair is linked, and whether no pair of its first id is in more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, number = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(batch.column("pairs").flatten().to_numpy())
                number += len(waiting[-1])
            if waiting and (batch is None or number >= PAIRS_PER_COUNT):
                pair, n = np.unique(np.concatenate(waiting), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])
                waiting, number = [], 0

    counts = (linked.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
              .withColumn("first", F.floor(F.col("pair") / second_size)))
    most = counts.groupBy("first").agg(F.max("n").alias("most"))
    return counts.join(most, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_tokens(docs: DataFrame, tokenizer_file: str, piece_file: str, text: str = "text",
                sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """``docs`` with the alignment of its texts' tokens in place of the text.

    The first tokenizer encodes a space and the text, the second one the text,
    before which it puts a space itself. New columns, which replace others of
    their names: ``n_a`` and ``n_b`` tokens, ``n_groups`` that end together,
    ``n_links`` pairs of tokens that share bytes, ``n_best`` links whose id pair
    is in as many texts as any of its first id, ``count_sum`` of those numbers of
    texts over all links, and ``groups_sha256`` of the written groups.

    Null and empty texts, and texts that a tokenizer doesn't keep byte for byte,
    have no tokens: zeros and an empty digest. Repeated rows count each.
    """
    context = docs.sparkSession.sparkContext
    first, second = Vocabulary.read(tokenizer_file), Pieces.read(piece_file)
    shared = context.broadcast(Linker(first, Pieces(second.model)))
    second_size = len(second.tokens)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            found = shared.value.link(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([block.column("key"), block.column("row"), *found.columns],
                                             ["key", "row", *found.schema.names])

    kept = [F.col(c) for c in docs.columns if c != text and c not in RESULTS]
    rows = docs.select(F.monotonically_increasing_id().alias("key"), F.struct(F.lit(0).alias("_"), *kept).alias("row"),
                       F.col(text).alias("text"))
    kinds = f"key long, row {rows.schema['row'].dataType.simpleString()}, {MEASURES}"
    linked = stage(rows.mapInArrow(link, f"{kinds}, pairs array<long>, times array<int>"), "linked_tokens")
    counts = stage(pair_counts(linked, second_size), "pair_counts")
    sent = counts.orderBy(F.desc("n"), "pair").limit(sent_pairs).toArrow().sort_by("pair")
    known = context.broadcast([sent[c].to_numpy() for c in ("pair", "n", "best")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = known.value
        for batch in batches:
            asked, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            size = batch.column("pairs").value_lengths().to_numpy()
            at = np.minimum(np.searchsorted(pair, asked), max(len(pair) - 1, 0))
            found = pair[at] == asked
            sums = group_sums(np.where(found, n[at] * times, 0), size), group_sums(np.where(found & best[at], times, 0), size)
            edge = pa.array(np.concatenate([[0], np.cumsum(group_sums(~found, size))]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], *map(pa.array, sums), *(pa.ListArray.from_arrays(edge, pa.array(x[~found])) for x in (asked, times))],
                [*batch.schema.names[:-2], "count_sum", "n_best", "pairs", "times"])

    scored = linked.mapInArrow(score, f"{kinds}, count_sum long, n_best long, pairs array<long>, times array<int>")
    if sent.num_rows == sent_pairs:
        rare = scored.select("key", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("key", "link.*")
        rare = rare.join(counts.withColumnRenamed("pair", "pairs"), "pairs").groupBy("key").agg(
            F.sum(F.col("n") * F.col("times")).alias("more_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"))
        scored = scored.join(rare, "key", "left").withColumns({
            "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0)), "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0))})
    return scored.select("row.*", *RESULTS).drop("_")


def token_links(spark: SparkSession, base: str, tokenizer_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut each document, side by side."""
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return link_tokens(docs, tokenizer_file or default_tokenizer_file(), piece_file)
