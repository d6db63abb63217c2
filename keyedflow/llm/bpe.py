"""Byte-level BPE encoding and decoding with a public rank file.

``encode`` turns texts into token ids, ``decode`` turns ids back into bytes.
Every Spark partition hands its distinct words to an in-process DuckDB, where
a recursive query holds one row per token and position, joins neighbouring
tokens with the merge table and contracts each word's leftmost pair of least
rank until no pair is left. Decoding joins ids with the vocabulary and puts the
bytes together with an ordered aggregate. Spark gives one Python process many
partitions in turn, and the process remembers what it has worked out, up to a
fixed number of words, so common words cost nothing extra.

Null texts count as empty and give no ids. Rows keep their other columns.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.llm.tables import text_blocks
from keyedflow.session import read_table

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Words longer than this are merged through a heap: the recursive query makes a
# new state per merge, which would cost the square of a very long word.
LONG_WORD = 200
WORDS_PER_QUERY = 20_000
KEPT_WORDS = 400_000
KEPT_LETTERS = 50
TOKENS_PER_QUERY = 1 << 18
BLOCK_BYTES = 2 << 20

# A symbol's place holds its word in the upper bits and its position in the lower 20, so neighbours follow from one sort.
MERGE_WORDS = """
WITH RECURSIVE state(place, token, live) AS (
  SELECT (word::BIGINT << 20) | pos, token, true FROM start
  UNION ALL
  (WITH pairs AS (
     SELECT place, token, lag(place) OVER near AS previous,
            CASE WHEN (lead(place) OVER near >> 20) = (place >> 20) THEN (token::BIGINT << 32) | lead(token) OVER near END AS pair
     FROM state WHERE live WINDOW near AS (ORDER BY place)),
   ranked AS (SELECT p.*, m.merged FROM pairs p LEFT JOIN merges m USING (pair)),
   least AS (SELECT place >> 20 AS word, min((merged::BIGINT << 20) | (place & 1048575)) AS pick FROM ranked GROUP BY 1)
   SELECT r.place,
          CASE WHEN (r.place & 1048575) = (pick & 1048575) THEN r.merged ELSE r.token END,
          pick IS NOT NULL
   FROM ranked r JOIN least ON word = (place >> 20)
   WHERE pick IS NULL OR previous IS NULL OR (previous >> 20) <> word OR (previous & 1048575) <> (pick & 1048575))
)
SELECT (place >> 20)::INTEGER AS word, token FROM state WHERE NOT live ORDER BY place
"""

DECODE_TOKENS = "SELECT string_agg(piece, '' ORDER BY pos) FROM tokens JOIN vocabulary USING (token)"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


class IdLists:
    """Numbered lists of token ids, kept end to end in one array."""

    def __init__(self, flat: np.ndarray | None = None, sizes: np.ndarray | None = None):
        self.flat, self.begin, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if flat is not None:
            self.add(flat, sizes)

    def add(self, flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Append lists and give their numbers."""
        first = len(self.size)
        self.begin = np.concatenate([self.begin, len(self.flat) + np.cumsum(sizes) - sizes])
        self.size = np.concatenate([self.size, sizes])
        self.flat = np.concatenate([self.flat, flat])
        return np.arange(first, len(self.size))

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered lists end to end, and how many each has."""
        size = self.size[numbers]
        where = np.repeat(self.begin[numbers] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        return self.flat[where], size

    def keep(self, count: int) -> None:
        """Let go of all lists but the first ``count``."""
        self.begin, self.size = self.begin[:count].copy(), self.size[:count].copy()
        self.flat = self.flat[:self.size.sum()].copy()


def first_half(known: dict) -> dict:
    """The entries that came first; common words are among them, as they turn up early."""
    return dict(islice(known.items(), len(known) // 2))


class Merger:
    """A DuckDB with the merge table and vocabulary loaded."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb

        self.ranks = ranks
        self.token_bytes = np.zeros(len(ranks), np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.byte_token = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        left, right, merged = [], [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a)
                    right.append(b)
                    merged.append(rank)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        pairs = np.array(left, np.int64) << 32 | np.array(right, np.int64)
        self.db.register("merges_in", pa.table({"pair": pairs, "merged": pa.array(merged, pa.int32())}))
        self.db.execute("CREATE TABLE merges AS FROM merges_in")
        self.db.register("vocabulary_in", pa.table(
            {"token": pa.array(list(ranks.values()), pa.int32()), "piece": [t.hex() for t in ranks]}))
        self.db.execute("CREATE TABLE vocabulary AS FROM vocabulary_in")

    def encode_words(self, words: list[bytes]) -> IdLists:
        """Token ids of each word."""
        found, order = IdLists(), np.zeros(len(words), np.int64)
        whole, long, short = [], [], []
        for i, word in enumerate(words):
            (whole if word in self.ranks else long if len(word) > LONG_WORD else short).append(i)
        order[whole] = found.add(np.array([self.ranks[words[i]] for i in whole], np.int32), np.ones(len(whole), np.int64))
        for i in long:
            ids = merge_long_word(words[i], self.ranks)
            order[i] = found.add(ids, np.array([len(ids)]))[0]
        for at in range(0, len(short), WORDS_PER_QUERY):
            part = short[at:at + WORDS_PER_QUERY]
            sizes = np.array([len(words[i]) for i in part])
            body = np.frombuffer(b"".join([words[i] for i in part]), np.uint8)
            begin = np.cumsum(sizes) - sizes
            self.db.register("start", pa.table({
                "word": np.repeat(np.arange(len(part), dtype=np.int32), sizes),
                "pos": (np.arange(len(body)) - np.repeat(begin, sizes)).astype(np.int32),
                "token": self.byte_token[body]}))
            merged = self.db.sql(MERGE_WORDS).to_arrow_table()
            order[part] = found.add(merged["token"].to_numpy(), np.bincount(merged["word"].to_numpy(), minlength=len(part)))
        return IdLists(*found.take(order))

    def decode_runs(self, runs: list[np.ndarray]) -> list[bytes]:
        """The bytes of each run of ids; an id outside the vocabulary ends the job."""
        if not runs:
            return []
        sizes = np.array([len(r) for r in runs])
        tokens = np.concatenate(runs).astype(np.int32)
        if len(tokens) and not (0 <= tokens.min() and tokens.max() < len(self.ranks)):
            raise ValueError("token id outside the vocabulary")
        self.db.register("tokens", pa.table({"pos": np.arange(len(tokens), dtype=np.int64), "token": tokens}))
        body = bytes.fromhex(self.db.execute(DECODE_TOKENS).fetchall()[0][0] or "")
        ends = np.cumsum(sums(self.token_bytes[tokens], sizes)).tolist()
        return [body[a:b] for a, b in zip([0, *ends], ends)]


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> np.ndarray:
    """The same merges as the recursive query, through a heap of pairs: n log n for a word of n bytes."""
    after = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    piece: list = [word[i:i + 1] for i in range(len(word))]
    heap: list = []

    def offer(i: int) -> None:
        j = after[i]
        if i >= 0 and j < len(word):
            both = piece[i] + piece[j]
            if both in ranks:
                heapq.heappush(heap, (ranks[both], i, both))

    for i in range(len(word) - 1):
        offer(i)
    while heap:
        _, i, both = heapq.heappop(heap)
        j = after[i]
        if piece[i] is None or j >= len(word) or piece[i] + piece[j] != both:
            continue
        piece[i], piece[j] = both, None
        after[i] = after[j]
        if after[j] < len(word):
            before[after[j]] = i
        if before[i] >= 0:
            offer(before[i])
        offer(i)
    return np.array([ranks[p] for p in piece if p is not None], np.int32)


class WordTable:
    """Ids of the words seen so far: of up to ``KEPT_WORDS`` words, each of up to ``KEPT_LETTERS`` letters."""

    def __init__(self, merger: Merger):
        import regex

        self.split = regex.compile(PATTERN).findall
        self.merger = merger
        self.number: dict[str, int] = {}
        self.ids = IdLists()

    def encode(self, texts: list[str]) -> pa.Array:
        """One list of ids per text; each distinct word is looked up or merged once."""
        if len(self.number) > KEPT_WORDS:
            self.number = first_half(self.number)
            self.ids.keep(len(self.number))
        cut = list(map(self.split, texts))
        counts = list(map(len, cut))
        words = pa.array(chain.from_iterable(cut), pa.large_string(), size=sum(counts)).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = sorted((w for w in distinct if w not in self.number), key=lambda w: len(w) > KEPT_LETTERS)
        found = self.merger.encode_words([w.encode() for w in new])
        self.number.update(zip(new, self.ids.add(found.flat, found.size).tolist(), strict=True))
        number = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        ids, size = self.ids.take(number[words.indices.to_numpy()])
        # Long words came last, so they can be let go again.
        while new and len(new[-1]) > KEPT_LETTERS:
            del self.number[new.pop()]
        self.ids.keep(len(self.number))
        ends = np.concatenate([[0], np.cumsum(sums(size, counts))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


class Memory:
    """What a Python process keeps from one task to the next for one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merger = Merger(ranks)
        self.words = WordTable(self.merger)


_memories: dict[str, Memory] = {}


def memory_for(digest: str, ranks: Broadcast) -> Memory:
    """This process's memory for the rank file with that digest; that of any other file is let go."""
    if digest not in _memories:
        _memories.clear()
        _memories[digest] = Memory(ranks.value)
    return _memories[digest]


def share_ranks(spark: SparkSession, path: str) -> tuple[str, Broadcast]:
    """The digest of a rank file, and its ranks for all executors (some 50,000 tokens, about 1 MB)."""
    with open(path, "rb") as f:
        digest = sha256(f.read()).hexdigest()
    return digest, spark.sparkContext.broadcast(read_ranks(path))


def sums(values: np.ndarray, sizes: list[int] | np.ndarray) -> np.ndarray:
    """Sums over consecutive groups of the given sizes."""
    total = np.concatenate([[0], np.cumsum(values)])
    return np.diff(total[np.concatenate([[0], np.cumsum(np.array(sizes, np.int64))])])


def encode(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with its text column replaced by ``ids``, the token ids (no special tokens)."""
    digest, ranks = share_ranks(docs.sparkSession, rank_file)
    kept = [c for c in docs.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, BLOCK_BYTES):
            found = memory_for(digest, ranks).words.encode([t or "" for t in block.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays([block.column(c) for c in kept] + [found], [*kept, ids])

    fields = [docs.schema[c] for c in kept]
    return docs.select(*kept, text).mapInArrow(run, T.StructType([*fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, rank_file: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with a binary column ``to``: the bytes that its ids stand for."""
    digest, ranks = share_ranks(encoded.sparkSession, rank_file)
    kept = [c for c in encoded.columns if c != to]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum([len(x) if x.is_valid else 0 for x in batch.column(ids)])
            at = 0
            while at < batch.num_rows:
                before = ends[at - 1] if at else 0
                stop = max(at + 1, int(np.searchsorted(ends, before + TOKENS_PER_QUERY, side="right")))
                block = batch.slice(at, stop - at)
                runs = [x.values.to_numpy(zero_copy_only=False) if x.is_valid else np.zeros(0, np.int32) for x in block.column(ids)]
                decoded = memory_for(digest, ranks).merger.decode_runs(runs)
                yield pa.RecordBatch.from_arrays([block.column(c) for c in kept] + [pa.array(decoded, pa.binary())], [*kept, to])
                at = stop

    fields = [encoded.schema[c] for c in kept]
    return encoded.select(*kept).mapInArrow(run, T.StructType([*fields, T.StructField(to, T.BinaryType())]))


def token_digests(spark: SparkSession, base: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and of the decoded bytes.

    One row per row of ``documents``; a null or empty text has 0 tokens and the
    digests of the empty string.
    """
    rank_file = rank_file or default_rank_file()
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    both = decode(encode(docs, rank_file), rank_file)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
