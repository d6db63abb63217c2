"""Benchmark passages in documents, word by word.

Every run of ten consecutive words of a benchmark item is a window. Words are
ordered by how rare they are in the documents, and a window is looked up only
under its rarest word and the word after it: a document that holds the window
must hold that pair. The pair's place in the window tells where the window
would have to begin and end, and only where that fits are all words compared.

Words are runs of ASCII letters and digits and of other non-ASCII characters,
with A-Z lowered. An item of fewer words is one window. The benchmark is
taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.tables import byte_texts, stage
from keyedflow.session import read_table

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

# Bytes that part words become spaces; A-Z become a-z.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    return text.translate(WORDS).split()


def item_blocks(items: DataFrame, limit: int = BLOCK_BYTES) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark as lists of ``(item id, text)`` of about ``limit`` bytes each."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), F.col("text")).where("text IS NOT NULL").toLocalIterator():
        block.append((row[0], row[1].encode()))
        size += len(block[-1][1])
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def word_uses(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> dict[bytes, int]:
    """How often each word of the vocabulary stands in the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, uses = shared.value.__contains__, Counter()
        for batch in batches:
            for body in byte_texts(batch.column(text)):
                uses.update(filter(known, words(body)))
        yield pa.RecordBatch.from_arrays([pa.array(list(uses), pa.binary()), pa.array(list(uses.values()), pa.int64())], ["word", "uses"])

    found = docs.select(text).mapInArrow(run, "word binary, uses long").groupBy("word").agg(F.sum("uses")).collect()
    return {bytes(w): n for w, n in found}


def window_index(block: list[tuple[str | None, bytes]], uses: dict[bytes, int], size: int) -> dict:
    """Windows by rarest word and next word: ``{word: {next: [(place, words, items)]}}``."""
    windows: dict[tuple, set] = {}
    for item, text in block:
        tokens = words(text)
        for i in range(max(1, len(tokens) - size + 1) if tokens else 0):
            windows.setdefault(tuple(tokens[i:i + size]), set()).add(item)
    index: dict = {}
    for window, items in windows.items():
        place = min(range(max(1, len(window) - 1)), key=lambda i: (uses.get(window[i], 0), window[i], i))
        after = window[place + 1] if len(window) > 1 else None
        index.setdefault(window[place], {}).setdefault(after, []).append((place, list(window), items))
    return index


def occurrences(tokens: list[bytes], index: dict) -> Iterator[tuple[int, int, set]]:
    """Each place ``(start, end, items)`` where a window stands in the tokens."""
    n = len(tokens)
    for i in [i for i, w in enumerate(tokens) if w in index]:
        entry = index[tokens[i]]
        for after in {None, tokens[i + 1] if i + 1 < n else None}:
            for place, window, items in entry.get(after, ()):
                start, end = i - place, i - place + len(window)
                if start >= 0 and end <= n and tokens[start:end] == window:
                    yield start, end, items


def _mark(docs: DataFrame, block: list, size: int, text: str) -> DataFrame:
    """Add a block's occurrences to ``_hit`` (one byte per word) and ``_items``."""
    uses = word_uses(docs, {w for _, t in block for w in words(t)}, text)
    shared = docs.sparkSession.sparkContext.broadcast((block, uses))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            index = window_index(*shared.value, size) if index is None else index
            marks, found = [], []
            for body, old, items in zip(byte_texts(batch.column(text)), batch.column("_hit").to_pylist(), batch.column("_items").to_pylist()):
                tokens = words(body)
                hit, items = bytearray(old) or bytearray(len(tokens)), set(items)
                for start, end, ids in occurrences(tokens, index):
                    hit[start:end] = b"\1" * (end - start)
                    items |= ids
                marks.append(bytes(hit))
                found.append(sorted(i for i in items if i is not None))
            new = {"_hit": pa.array(marks, pa.binary()), "_items": pa.array(found, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) if c in new else batch.column(c) for c in names], names)

    return docs.mapInArrow(run, docs.schema)


def contaminated_words(docs: DataFrame, items: DataFrame, text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``_hit``, a byte per word that is 1 inside a benchmark window, and ``_items``, the ids met.

    An item without an id still marks words but is not named. Null texts have no words.
    """
    found = docs.withColumn("_hit", F.lit(b"")).withColumn("_items", F.array().cast("array<string>"))
    blocks = 0
    for block in item_blocks(items):
        found = _mark(stage(found, "contamination") if blocks else found, block, size, text)
        blocks += 1
    return found if blocks else _mark(found, [], size, text)


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that stand in benchmark windows, and the items they come from.

    One row per row of ``documents``.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = contaminated_words(docs, read_table(spark, base, "benchmark"))
    hits = F.length(F.translate(F.hex("_hit"), "0", "")).cast("long")
    return found.select("doc_id", F.octet_length("_hit").cast("long").alias("n_words"), hits.alias("n_hit"),
                        F.size("_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark window. Columns are those of ``docs``."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return contaminated_words(rows, items).where(F.instr(F.hex("_hit"), "1") == 0).select("row.*")
