"""Byte-level BPE encoding and decoding with a ``tokenizer.json`` file, in rounds over flat arrays.

The bytes of many words lie end to end in one array of symbols. Each round looks
up the rank of every new pair of neighbours by binary search over the sorted
pairs of the merge table, finds the least rank of each word, and merges all of
the word's pairs of that rank at once, from left to right. Words without a
known pair leave the array, so later rounds get shorter. Merges only ever build
on tokens made by lower ranks, so the result is that of merging one pair at a time.

Nothing is kept from one block of texts to the next, so memory depends on the
size of a block, or of the longest text, and not on how many words there are.

Null and empty texts have no ids. The strings of special tokens become their
ids unless ``specials=False`` treats them as plain text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.llm.tables import flat_bytes, text_blocks
from keyedflow.session import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"

# How byte-level tokenizers cut a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_BYTES = 8 << 20
NO_RANK = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE: token bytes by id, special tokens, and the merge table sorted by pair.

    ``joined`` tells for each two bytes whether any token holds them side by side.
    """

    tokens: list[bytes]
    specials: dict[str, int]
    byte_ids: np.ndarray
    joined: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @staticmethod
    def read(path: str) -> "Vocabulary":
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, added = spec["model"], spec["added_tokens"]
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"not a plain byte-level BPE: {path}")
        letters = byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        ids = model["vocab"]
        specials = {t["content"]: t["id"] for t in added}
        tokens = [b""] * (1 + max([*ids.values(), *specials.values()]))
        for token, i in ids.items():
            tokens[i] = token.encode() if token in specials else bytes(map(byte_of.__getitem__, token))
        for token, i in specials.items():
            tokens[i] = token.encode()
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([ids[a] * len(tokens) + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        joined = np.zeros(1 << 16, bool)
        joined[[a << 8 | b for token in ids for a, b in pairwise(map(byte_of.get, token)) if token not in specials]] = True
        return Vocabulary(tokens, specials, np.array([ids[c] for c in letters], np.int64), joined, pairs[order],
                          order.astype(np.int32), np.array([ids[a + b] for a, b in merges], np.int64))

    @cached_property
    def split_words(self):
        import regex

        return regex.compile(WORDS).findall

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or ``NO_RANK`` where it can't be merged."""
        pair = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_RANK)

    def merge(self, body: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each word has.

        ``body`` holds the words' bytes end to end, ``sizes`` their lengths (1 or more).
        """
        first = np.cumsum(sizes) - sizes
        if not len(body):
            return np.zeros(0, np.int32), sizes
        done = np.full(len(body), -1, np.int32)
        symbol, place = self.byte_ids[body], np.arange(len(body))
        last = np.zeros(len(body), bool)
        last[first + sizes - 1] = True
        # No merge crosses two bytes that no token holds, so long words fall into short stretches.
        last[:-1] |= ~self.joined[body[:-1].astype(np.int64) << 8 | body[1:]]
        rank = np.full(len(body), NO_RANK, np.int32)
        inner = np.flatnonzero(~last)
        rank[inner] = self.pair_ranks(symbol[inner], symbol[inner + 1])
        while len(symbol):
            begin = np.flatnonzero(np.concatenate([[True], last[:-1]]))
            least = np.repeat(np.minimum.reduceat(rank, begin), np.diff(begin, append=len(symbol)))
            hit = np.flatnonzero((rank == least) & (rank != NO_RANK))
            # Pairs that overlap are one symbol repeated: every other one is merged.
            count = np.arange(len(hit))
            fresh = np.diff(hit, prepend=-2) != 1
            hit = hit[(count - np.maximum.accumulate(np.where(fresh, count, 0))) % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            last[hit] = last[hit + 1]
            rank[hit] = NO_RANK
            stays = least != NO_RANK
            done[place[~stays]] = symbol[~stays]
            stays[hit + 1] = False
            moved = np.cumsum(stays) - 1
            at = moved[hit]
            symbol, place, last, rank = symbol[stays], place[stays], last[stays], rank[stays]
            before = at[at > 0] - 1
            near = np.concatenate([before[~last[before]], at[~last[at]]])
            rank[near] = self.pair_ranks(symbol[near], symbol[near + 1])
        found = done >= 0
        return done[found], np.add.reduceat(found, first, dtype=np.int64)

    @cached_property
    def split_specials(self):
        """Cuts a text around the strings of special tokens, the longest first."""
        names = sorted(self.specials, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, names)) + ")").split if names else lambda text: [text]

    def encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has; each distinct word is merged once."""
        cut = [self.split_words(t) for t in texts]
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        words = pa.array(chain.from_iterable(cut), pa.large_string(), size=int(counts.sum())).dictionary_encode()
        body, edge = flat_bytes(words.dictionary)
        ids, size = self.merge(body, np.diff(edge))
        number = words.indices.to_numpy()
        length = size[number]
        end = np.cumsum(length)
        begin = (np.cumsum(size) - size)[number]
        return ids[np.repeat(begin - end + length, length) + np.arange(length.sum())], group_sums(length, counts)

    def encode(self, texts: list[str | None], specials: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has."""
        cut = [self.split_specials(t or "") if specials else [t or ""] for t in texts]
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        # Every second part is the string of a special token.
        special = np.array([self.specials[p] if i % 2 else -1 for parts in cut for i, p in enumerate(parts)], np.int32)
        ids, size = self.encode_plain(["" if s >= 0 else p for s, p in zip(special, chain.from_iterable(cut))])
        at = np.flatnonzero(special >= 0)
        ids = np.insert(ids, np.cumsum(size)[at], special[at])
        size[at] = 1
        return ids, group_sums(size, counts)

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text that ids stand for; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive groups of so many values (0 or more)."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(counts)])])


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids", specials: bool = True) -> DataFrame:
    """``docs`` with its text column replaced by ``ids``, the token ids; a column of that name is replaced too."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(tokenizer_file))
    kept = [c for c in docs.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, BLOCK_BYTES):
            flat, size = vocabulary.value.encode(block.column(text).to_pylist(), specials)
            found = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([block.column(c) for c in kept] + [found], [*kept, ids])

    fields = [docs.schema[c] for c in kept]
    return docs.select(*kept, text).mapInArrow(run, T.StructType([*fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with a text column ``to`` that its ids stand for (null: empty); a column of that name is replaced."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary.read(tokenizer_file))
    kept = [c for c in encoded.columns if c != to]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [vocabulary.value.decode(x.values.to_pylist() if x.is_valid else []) for x in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(decoded, pa.string())], [*kept, to])

    fields = [encoded.schema[c] for c in kept]
    return encoded.select(*kept).mapInArrow(run, T.StructType([*fields, T.StructField(to, T.StringType())]))


def round_trip_digests(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and of the decoded text.

    One row per row of ``documents``; a null or empty text has 0 tokens and the digests of the empty string.
    """
    path = tokenizer_file or default_tokenizer_file()
    both = decode(encode(read_table(spark, base, "documents").select("doc_id", "text"), path), path)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
