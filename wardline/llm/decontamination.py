"""Finding benchmark passages in documents with suffix arrays over the documents.

Every task turns its share of the documents into shards of word numbers and sorts each
shard's suffixes. All suffixes of the benchmark are then binary-searched in each shard.
A match long enough marks the document's words and names the benchmark item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read_table, spread, text_slices, texts_as_bytes, write_once

WINDOW_WORDS = 10
# Benchmark words sent to the tasks at a time; a larger benchmark is searched in several passes.
BLOCK_WORDS = 2_000_000
SHARD_BYTES = 8 << 20

# Maps a text's bytes to lower case and every ASCII character that belongs to no word to a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, in lower case."""
    return text.translate(_WORD_BYTES).split()


class Benchmark:
    """The words of a block of benchmark items, numbered, with every suffix that may match.

    ``needles`` holds, for each window of an item, its next ``window`` word numbers (an
    item shorter than that is one window, padded with zeros); ``sizes`` the words in it.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        needles: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words((text or "").encode())]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                needles.setdefault(tuple(words[start:start + window]), set()).update([] if item_id is None else [item_id])
        self.window = window
        self.items = list(needles.values())
        self.sizes = np.array([len(n) for n in needles], np.int64)
        self.needles = np.zeros((len(needles), window), ">u4")
        for row, needle in zip(self.needles, needles):
            row[:len(needle)] = needle

    def search(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur in a shard of word numbers: positions and window numbers.

        Documents in the shard end with a zero, and so does the shard. Zero also stands for
        every word that no item has. A suffix whose first word is such a word can't match,
        nor can one that meets a zero before the shortest window ends, so they are left out
        of the suffix array.
        """
        if not len(self.sizes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        padded = np.concatenate([shard, np.zeros(self.window, np.uint32)]).astype(">u4")
        zeros = np.flatnonzero(padded == 0)
        run = zeros[np.searchsorted(zeros, np.arange(len(shard)))] - np.arange(len(shard))
        starts = np.flatnonzero(run >= self.sizes.min())
        # Big-endian numbers compare as bytes in the order of the words they stand for.
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.window)[starts])
        suffixes = suffixes.view(f"S{4 * self.window}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        last = self.needles.copy()
        last[np.arange(self.window) >= self.sizes[:, None]] = 0xFFFFFFFF
        first = np.searchsorted(suffixes, self.needles.view(suffixes.dtype).ravel(), side="left")
        found = np.searchsorted(suffixes, last.view(suffixes.dtype).ravel(), side="right") - first
        window, nth = spread(found)
        return starts[order[first[window] + nth]], window


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of at most about ``block_words`` words, read one item at a time; at least one block."""
    items, size, full = [], 0, 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct()
    for item_id, text in rows.toLocalIterator():
        if not text:
            continue
        items.append((item_id, text))
        size += len(text) // 2 + 1
        if size >= block_words:
            yield Benchmark(items, window)
            items, size, full = [], 0, full + 1
    if items or not full:
        yield Benchmark(items, window)


_MATCHES = "items array<string>, matches array<struct<first: long, words: long>>"


def _search_block(texts: DataFrame, block: Broadcast[Benchmark], keep_text: bool) -> DataFrame:
    """Add what one block finds to the ``items`` and ``matches`` that earlier blocks found in the same texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = block.value
        number = target.numbers.get
        for batch in text_slices(batches, max_bytes=SHARD_BYTES):
            words = [split_words(t) for t in texts_as_bytes(batch.column("text"))]
            sizes = np.array([len(w) for w in words], np.int64)
            ends = np.cumsum(sizes + 1)
            starts = ends - 1 - sizes
            marks = np.zeros(int(ends[-1]) + 1, np.int64)
            for start, matches in zip(starts.tolist(), batch.column("matches").to_pylist()):
                for m in matches:
                    marks[start + m["first"]] += 1
                    marks[start + m["first"] + m["words"]] -= 1
            shard = np.zeros(int(ends[-1]), np.uint32)
            for w, start in zip(words, starts):
                shard[start:start + len(w)] = np.fromiter((number(x, 0) for x in w), np.uint32, len(w))
            at, which = target.search(shard)
            np.add.at(marks, at, 1)
            np.add.at(marks, at + target.sizes[which], -1)
            items = [set(i) for i in batch.column("items").to_pylist()]
            for row, w in set(zip(np.searchsorted(ends, at, side="right").tolist(), which.tolist())):
                items[row] |= target.items[w]
            edges = np.diff((np.cumsum(marks) > 0).astype(np.int8), prepend=0)
            matches = [[] for _ in words]
            firsts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            for row, first, stop in zip(np.searchsorted(ends, firsts, side="right").tolist(), firsts, stops):
                matches[row].append({"first": int(first - starts[row]), "words": int(stop - first)})
            columns = {
                "doc": batch.column("doc"), "text": batch.column("text"), "n_words": pa.array(sizes),
                "n_hit": pa.array([sum(m["words"] for m in row) for row in matches], pa.int64()),
                "items": pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                "matches": pa.array(matches, pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())]))),
            }
            if not keep_text:
                del columns["text"]
            yield pa.RecordBatch.from_pydict(columns)

    return texts.mapInArrow(find, f"doc {texts.schema['doc'].dataType.simpleString()}, {'text string, ' * keep_text}"
                                  f"n_words long, n_hit long, {_MATCHES}")


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW_WORDS,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Mark the benchmark passages in every document.

    Returns one row per row of ``docs``: ``doc``, a struct of the columns ``keep``; n_words;
    n_hit, the words inside an occurrence of a benchmark window; ``items``, the sorted ids of
    the items found; and ``matches``, the longest runs of hit words as (first word, words).
    A window is ``window`` words of an item in a row, or the whole of a shorter item. A null
    text has no words. Benchmark rows without a text are ignored, and repeated ones count once;
    passages of an item without an id count like others, but add nothing to ``items``. Each ``block_words`` of benchmark are a pass of their own over the documents, so a
    task never holds more of the benchmark than that.
    """
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), F.col("text").cast("string").alias("text"),
                        *(F.array().cast(f.split(" ", 1)[1]).alias(f.split(" ", 1)[0]) for f in _MATCHES.split(", ", 1)))
    blocks = _blocks(benchmark, window, block_words)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        found = _search_block(found, docs.sparkSession.sparkContext.broadcast(block), following is not None)
        if following is not None:
            found = write_once(found, "searched")
        block = following
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with all their columns."""
    return find_passages(docs, benchmark, docs.columns, window).filter("n_hit = 0").select("doc.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document of a folder."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), ["doc_id"])
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "matches")
