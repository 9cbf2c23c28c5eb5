"""Removing passages that repeat earlier text, found with a sorted index of hashes.

A passage repeats if its first ``LENGTH`` bytes also start somewhere earlier. Sorting every
suffix of a corpus would need many times its size, so only hashes of anchors are sorted: in
each window of ``LENGTH`` bytes the ``ANCHOR``-byte string with the smallest hash. Equal windows
have the same anchor at the same place, so they always meet when the anchors are sorted.

The index is a family of sorted levels. New documents get sorted anchors of their own, which
are merged with those of the existing levels to find the matches. Two levels of a size are
then merged into one of double size, so an anchor is rewritten only a logarithmic number of times.

Most matches are settled by the sorted anchors alone: all windows around an anchor are the
same bytes as around an earlier one. Where only some of them are, at the edges of a repeated
passage, the bytes around the anchor are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read_table, spread, texts_as_bytes, write_once

LENGTH = 100
ANCHOR = 32
SPAN = LENGTH - ANCHOR  # windows around an anchor start at most this many bytes before it
# Documents that enter the index at a time.
BATCH_DOCUMENTS = 50_000_000
# Bytes hashed at a time. Longer texts are hashed in parts that overlap by a window.
SEGMENT = 1 << 19
# Places of one anchor whose surroundings are compared in one task.
CROWD = 100_000
NO_ID = 2**63 - 1

CANDIDATE, REPEATED, UNSETTLED, VARIES, INDEXED = range(5)

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_BYTES = (np.arange(1, 257, dtype=np.uint64) * _MIX[0]) ^ (np.arange(1, 257, dtype=np.uint64) * _MIX[1] >> np.uint64(23))


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two strings in a row from the hash of each."""
    out = left * _MIX[0]
    out ^= out >> np.uint64(31)
    out += right * _MIX[1]
    out ^= out >> np.uint64(29)
    return out


def hash_strings(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``ANCHOR`` bytes and of the ``LENGTH`` bytes from every position on."""
    hashes, size = _BYTES[data], 1
    while size < ANCHOR:
        hashes = _join(hashes[:-size], hashes[size:])
        size *= 2
    double = _join(hashes[:-ANCHOR], hashes[ANCHOR:])  # 64 bytes; two that overlap cover a window
    rest = LENGTH - 2 * ANCHOR
    return hashes, _join(double[:-rest], double[rest:])


def find_anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The anchors of the windows that begin at ``starts``, in order.

    Returns for each anchor its hash, a hash of all bytes of its windows and its place in
    them, and the first and last start of its windows.
    """
    hashes, windows = hash_strings(data)
    least = hashes >> np.uint64(24) << np.uint64(24) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= SPAN + 1:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = SPAN + 1 - size
    least = np.minimum(least[:len(least) - rest], least[rest:])
    at = (least[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))[:len(at)]
    low, high, at = starts[first], starts[np.append(first[1:], len(starts)) - 1] if len(first) else starts[:0], at[first]
    around = _join(_join(windows[low], windows[high]), ((high - low) * 256 + at - low).astype(np.uint64))
    return hashes[at], around, low, high


def _segments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as blocks of about ``SEGMENT`` bytes: bytes, window starts, and each start's text and place in it."""
    parts, size = [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text) - LENGTH + 1, SEGMENT):
            part = text[at:at + SEGMENT + LENGTH - 1]
            parts.append((row, at, part))
            size += len(part)
            if size >= SEGMENT:
                yield _block(parts)
                parts, size = [], 0
    if parts:
        yield _block(parts)


def _block(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for _, _, p in parts])
    part, nth = spread(sizes - LENGTH + 1)
    starts = (np.cumsum(sizes) - sizes)[part] + nth
    rows, offsets = np.array([p[0] for p in parts]), np.array([p[1] for p in parts])
    return np.frombuffer(b"".join(p for _, _, p in parts), np.uint8), starts, rows[part], offsets[part] + nth


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where rows sorted by these columns differ from the row before."""
    differs = reduce(np.logical_or, (c[1:] != c[:-1] for c in columns))
    return np.concatenate([[True], differs])[:len(columns[0])]


def _at_first(first: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which rows start where the first row of their group does: that row, and the same place in a repeated document."""
    least = np.flatnonzero(first)[np.cumsum(first) - 1]
    return (doc == doc[least]) & (place.view(np.int64) >> 28 == place[least].view(np.int64) >> 28)


# ``place`` packs the first window start, the number of further ones, and some bits of the text's hash.
def _pack(start: np.ndarray, more: np.ndarray, mark: np.ndarray) -> np.ndarray:
    return start << 28 | more << 21 | mark


_ANCHORS = "anchor long, around long, doc_id long, place long, kind byte"


def anchor_rows(texts: DataFrame) -> DataFrame:
    """The anchors of texts (doc_id, mark, text): anchor, around, doc_id, place and kind.

    What a task sees repeated among its own texts is marked so. For every anchor at most one row
    is then left to be compared with those of other tasks, however often the anchor occurs.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column("doc_id").to_numpy(), batch.column("mark").to_numpy()
            found = []
            for data, starts, rows, places in _segments(texts_as_bytes(batch.column("text"))):
                anchor, around, low, high = find_anchors(data, starts)
                at = np.searchsorted(starts, low)
                found.append((anchor, around, ids[rows[at]].view(np.uint64),
                              _pack(places[at], high - low, marks[rows[at]]).view(np.uint64)))
            if not found:
                continue
            anchor, around, doc, place = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((place, doc, around, anchor))
            anchor, around, doc, place = anchor[order], around[order], doc[order], place[order]
            new_anchor = _new(anchor)
            first = new_anchor | _new(around)
            varies = np.add.reduceat(first, np.flatnonzero(new_anchor)) > 1
            earliest = _at_first(first, doc, place)
            unsettled = earliest & varies[np.cumsum(new_anchor) - 1]
            kind = np.where(unsettled, UNSETTLED, np.where(earliest, CANDIDATE, REPEATED)).astype(np.int8)
            extra = anchor[new_anchor][varies]
            none = np.zeros(len(extra), np.uint64)
            columns = [np.concatenate([a, b]).view(np.int64) for a, b in
                       ((anchor, extra), (around, none), (doc, none), (place, none))]
            kind = np.concatenate([kind, np.full(len(extra), VARIES, np.int8)])
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(kind)],
                                             ["anchor", "around", "doc_id", "place", "kind"])

    return texts.mapInArrow(scan, _ANCHORS)


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Batches sorted by ``column``, cut so that equal values stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(column).to_numpy()
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or held and held[-1].column(column)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def merge_scan(anchors: DataFrame) -> DataFrame:
    """Sort the anchors of all levels together and judge each: doc_id, place, kind and its anchor.

    REPEATED: every window around it also starts earlier. UNSETTLED: the anchor occurs with other
    bytes around it, so its windows must be compared one by one. All others repeat nothing.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "anchor"):
            anchor, around, doc, place, kind = (table.column(c).to_numpy() for c in
                                                ("anchor", "around", "doc_id", "place", "kind"))
            settled = (kind == REPEATED) | (kind == UNSETTLED)
            out = [(anchor[settled], doc[settled], place[settled], kind[settled])]
            anchor, around, doc, place, kind = (c[~settled] for c in (anchor, around, doc, place, kind))
            if len(anchor):
                order = np.lexsort((place, doc, around, kind == VARIES, anchor))
                anchor, around, doc, place, kind = (c[order] for c in (anchor, around, doc, place, kind))
                new_anchor = _new(anchor)
                first = new_anchor | _new(around, kind == VARIES)
                groups, group = np.flatnonzero(new_anchor), np.cumsum(new_anchor) - 1
                varies = (np.add.reduceat(first.astype(int), groups) > 1)[group]
                asked = np.logical_or.reduceat(kind != INDEXED, groups)[group]
                earliest = _at_first(first, doc, place)
                judged = np.where(earliest, UNSETTLED, REPEATED).astype(np.int8)
                told = np.where(earliest, varies & asked & (kind != VARIES), kind == CANDIDATE)
                out.append((anchor[told], doc[told], place[told], judged[told]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                             ["anchor", "doc_id", "place", "kind"])

    # Settled rows only pass through; they are dealt by their place, so that a frequent anchor stays light.
    settled = F.col("kind").isin(REPEATED, UNSETTLED)
    return (anchors.repartition(F.when(settled, F.xxhash64("doc_id", "place")).otherwise(F.col("anchor")))
            .sortWithinPartitions("anchor").mapInArrow(judge, "anchor long, doc_id long, place long, kind byte"))


def compare_windows(texts: DataFrame, unsettled: DataFrame, crowd: int = CROWD) -> DataFrame:
    """The windows around unsettled anchors that also start earlier: doc_id, mark, start and end of the starts.

    The places of an anchor that has over ``crowd`` of them are dealt to several tasks. Each task tells
    what repeats among its own places; the earliest place of every window it saw is then
    compared with those of the other tasks.
    """
    crowded = write_once(unsettled.groupBy("anchor").agg(F.ceil(F.count("*") / crowd).alias("tasks"))
                         .filter("tasks > 1"), "crowded")
    task = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id", "place"), F.col("tasks")))
    mark = F.col("place").bitwiseAND((1 << 21) - 1)
    wanted = (unsettled.join(crowded, "anchor", "left")
              .withColumn("group", F.when(F.col("tasks").isNull(), F.col("anchor")).otherwise(task))
              .groupBy("doc_id", mark.alias("mark"))  # no more than the text has anchors
              .agg(F.collect_list(F.struct("group", F.col("tasks").isNotNull().alias("dealt"), "place")).alias("at")))
    start, more = F.shiftright("a.place", 28), F.shiftright("a.place", 21).bitwiseAND(127)
    around = (texts.join(wanted, ["doc_id", "mark"])
              .select("doc_id", F.col("text").cast("binary").alias("text"), F.explode("at").alias("a"))
              .select("doc_id", "a.group", "a.dealt", "a.place",
                      F.substring("text", (start + 1).cast("int"), (more + LENGTH).cast("int")).alias("bytes")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "group"):
            doc, place, dealt = (table.column(c).to_numpy() for c in ("doc_id", "place", "dealt"))
            parts = table.column("bytes").to_pylist()
            sizes = np.array([len(p) for p in parts])
            row, nth = spread(sizes - LENGTH + 1)
            windows = hash_strings(np.frombuffer(b"".join(parts), np.uint8))[1][(np.cumsum(sizes) - sizes)[row] + nth]
            start = (place >> 28)[row] + nth
            order = np.lexsort((start, doc[row], windows))
            window, where, at = windows[order], doc[row][order], start[order]
            new = _new(window)
            # A repeated row is the same place, not an earlier one.
            least = np.flatnonzero(new)[np.cumsum(new) - 1]
            later = np.zeros(len(row), bool)
            later[order] = (where != where[least]) | (at != at[least])
            edge = np.diff(np.concatenate([[0], later.astype(np.int8), [0]]))
            inner = np.flatnonzero(later[1:] & later[:-1] & (row[1:] != row[:-1])) + 1
            first = np.sort(np.concatenate([np.flatnonzero(edge == 1), inner]))
            last = np.sort(np.concatenate([np.flatnonzero(edge == -1), inner])) - 1
            asked = np.flatnonzero(dealt[row] & ~later)
            first, last = np.concatenate([first, asked]), np.concatenate([last, asked])
            open_window = pa.array(windows[first].view(np.int64), mask=np.arange(len(first)) < len(first) - len(asked))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c) for c in (doc[row[first]], place[row[first]] & (1 << 21) - 1, start[first], start[last])),
                 open_window], ["doc_id", "mark", "first", "last", "window"])

    compared = (around.repartition("group").sortWithinPartitions("group")
                .mapInArrow(compare, "doc_id long, mark long, first long, last long, window long"))
    columns = ["doc_id", "mark", "first", "last"]
    if crowded.isEmpty():
        return compared.select(columns)
    compared = write_once(compared, "compared")
    # At most one place a task for each window, repeated rows aside.
    asked, place = compared.filter("window is not null"), F.struct("doc_id", "first")
    earliest = asked.groupBy("window").agg(F.min(place).alias("earliest"))
    later = asked.join(earliest, "window").filter(place != F.col("earliest"))
    return compared.filter("window is null").select(columns).union(later.select(columns))


class PassageIndex:
    """Sorted anchor levels of all documents seen so far, each twice the size of the next."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, anchors: DataFrame) -> None:
        """Add the anchors of a batch as a level, then merge levels of equal size."""
        size = 1
        while self.levels and self.levels[-1][0] == size:
            anchors = anchors.union(self.levels.pop()[1])
            size *= 2
        self.levels.append((size, write_once(self._earliest(anchors), "anchors")))

    @staticmethod
    def _earliest(anchors: DataFrame) -> DataFrame:
        """One row for each anchor and the bytes around it, the earliest, in the order of the anchors."""
        return (anchors.filter(F.col("kind").isin(CANDIDATE, UNSETTLED, INDEXED)).groupBy("anchor", "around")
                .agg(F.min(F.struct("doc_id", "place")).alias("at"))
                .select("anchor", "around", "at.doc_id", "at.place", F.lit(INDEXED).cast("byte").alias("kind"))
                .sortWithinPartitions("anchor"))

    def rows(self) -> list[DataFrame]:
        return [level for _, level in self.levels]


def repeated_windows(texts: DataFrame, batch_documents: int = BATCH_DOCUMENTS, crowd: int = CROWD) -> DataFrame:
    """All windows of texts (doc_id, mark, text) that also start earlier: doc_id, mark, first and last start."""
    total = texts.count()
    batches = max(1, -(-total // batch_documents))
    if batches == 1:
        parts = [texts]
    else:
        bounds = texts.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.1 / batches)
        edges = [None, *sorted({int(b) for b in bounds}), None]
        parts = [texts.filter((F.lit(True) if low is None else F.col("doc_id") > low)
                              & (F.lit(True) if high is None else F.col("doc_id") <= high))
                 for low, high in zip(edges, edges[1:])]
    index, found = PassageIndex(), []
    for n, part in enumerate(parts):
        anchors = anchor_rows(part)
        if len(parts) > 1:
            anchors = write_once(anchors, "anchors")
        judged = write_once(merge_scan(reduce(DataFrame.union, [anchors, *index.rows()])), "judged")
        place = F.col("place")
        found.append(judged.filter(F.col("kind") == REPEATED).select(
            "doc_id", place.bitwiseAND((1 << 21) - 1).alias("mark"), F.shiftright(place, 28).alias("first"),
            (F.shiftright(place, 28) + F.shiftright(place, 21).bitwiseAND(127)).alias("last")))
        found.append(compare_windows(texts, judged.filter(F.col("kind") == UNSETTLED), crowd))
        if n + 1 < len(parts):
            index.add(anchors)
    return reduce(DataFrame.union, found)


def remove_repeated(docs: DataFrame, keep: list[str], batch_documents: int = BATCH_DOCUMENTS,
                    with_text: bool = False, crowd: int = CROWD) -> DataFrame:
    """Remove from every text the bytes that lie in a ``LENGTH``-byte string that also starts earlier.

    Earlier is in a document with a smaller doc_id, or before in the same one; strings may overlap
    and are judged on the texts as given. Returns one row per row of ``docs``: ``doc``, a struct of
    the columns ``keep``; n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 and, if
    asked for, the remaining bytes as ``kept``. A null text is empty; texts under ``LENGTH`` bytes
    lose nothing. Rows that share a doc_id count as versions of one document, so the same
    place in two of them does not repeat; so do all rows with a null id, which come last.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"))
    texts = texts.withColumn("mark", F.xxhash64("text").bitwiseAND((1 << 21) - 1))
    windows = repeated_windows(texts.select("doc_id", "mark", "text"), batch_documents, crowd)
    spans = windows.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(texts_as_bytes(batch.column("text")), batch.column("spans")):
                removed, runs, kept, at = 0, 0, [], 0
                if spans.is_valid:
                    first = spans.values.field("first").to_numpy()
                    last = spans.values.field("last").to_numpy()
                    order = np.argsort(first, kind="stable")
                    start, end = first[order], np.maximum.accumulate(last[order] + LENGTH)
                    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
                    for a, b in zip(start[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist()):
                        kept.append(text[at:a])
                        removed, runs, at = removed + b - a, runs + 1, b
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), removed, runs, hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(c) for c in list(zip(*rows))[:len(names) - 1]]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], names)

    names = ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text
    return (texts.join(spans, ["doc_id", "mark"], "left").select("doc", "text", "spans")
            .mapInArrow(cut, f"doc {texts.schema['doc'].dataType.simpleString()}, n_bytes long, n_removed long, "
                             "n_spans long, kept_sha256 string" + ", kept binary" * with_text))


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document of a folder."""
    return remove_repeated(read_table(spark, folder, "documents"), ["doc_id"]).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
