"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints within ``r`` bits of each other have a value between them that is within
half of ``r`` from both. So every fingerprint is sent to all values in its half-radius ball,
and those that meet at a value are compared. To keep the balls small, a fingerprint is first
split into two halves: of ``r`` differing bits at most ``r // 2`` lie in one of the halves, so
the ball has half of that radius and 33 values instead of 2,081 for ``r`` = 4. The whole
fingerprints that meet there are then compared bit by bit.

A value where very many fingerprints meet is not compared pair by pair. Its members go to
the values of their whole 64-bit balls, where every two that meet are within ``r`` bits and need
no comparison at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardline.llm.common import read_table, text_slices, texts_as_bytes, write_once
from wardline.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# From this many fingerprints at one value on, whole balls cost less than comparing all pairs.
CROWD = 2048


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: bit i is set if it is set in over half of the shingle hashes.

    Words are separated by ASCII white space and A-Z are lower-cased. A text with fewer words
    than a shingle is one shingle, and one without words has fingerprint 0.
    """
    words = text.lower().split()  # both treat ASCII characters only
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    bits = np.zeros(64, np.int64)
    starts = starts.tolist()
    for at in range(0, n, 1 << 16):
        stop = min(n, at + (1 << 16))
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at:stop], last[at:stop])),
                             np.uint64, stop - at)
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view(np.uint64)[0])


def fingerprint_texts(docs: DataFrame, keep: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` of ``docs``, as a struct ``doc``, and the fingerprint as a signed long."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            prints = np.array([simhash(t, shingle_words) for t in texts_as_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(prints.view(np.int64))], ["doc", "fp"])

    frame = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), F.col("text").cast("string").alias("text"))
    return frame.mapInArrow(hash_texts, f"doc {frame.schema['doc'].dataType.simpleString()}, fp long")


def ball(bits: range, radius: int) -> np.ndarray:
    """All masks with at most ``radius`` of the given bits set."""
    return np.array([sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(bits, n)],
                    np.uint64)


def _runs(batches: Iterator[pa.RecordBatch], crowd: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
    """Rows (half, value, fp) that arrive in that order, as blocks of whole groups.

    Only a group of over ``crowd`` rows may be cut; the flag says that a block starts inside one.
    """
    held, cut_key = np.zeros((3, 0), np.int64), None

    def block(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
        return *rows, cut_key is not None and bool((rows[:2, 0] == cut_key).all())

    for batch in batches:
        rows = np.concatenate([held, np.stack([batch.column(c).to_numpy() for c in ("half", "value", "fp")])], axis=1)
        other = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
        cut = int(other[-1]) + 1 if len(other) else 0
        crowded = rows.shape[1] - cut > crowd
        if crowded:
            cut = rows.shape[1]
        if cut:
            yield block(rows[:, :cut])
            cut_key = rows[:2, -1].copy() if crowded else None
        held = rows[:, cut:]
    if held.shape[1]:
        yield block(held)


def _links_within(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a small group within ``distance``: at most one a member and step."""
    values = fps.view(np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= distance
    label = np.arange(len(fps))
    while True:
        # The smallest label in reach of each member, until nothing changes.
        new = np.where(near, label[None, :], len(fps)).min(axis=1)
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(fps))
    return fps[linked], fps[label[linked]]


def link_fingerprints(fps: DataFrame, distance: int = MAX_DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``distance`` bits of each other.

    Chains of near fingerprints come out connected, though not every near pair has a link of
    its own: a group of n near fingerprints gives links in proportion to n, not to its square.
    """
    radius = (distance // 2 + 1) // 2
    masks = [ball(range(32 * half, 32 * half + 32), radius) for half in (0, 1)]
    keep = [np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000)]

    def spread_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                fp = batch.column("fp").to_numpy()[start:start + 4096]
                for half in (0, 1):
                    values = ((fp.view(np.uint64)[:, None] & keep[half]) ^ masks[half]).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(values), half)), pa.array(values.view(np.int64)),
                         pa.array(np.repeat(fp, len(masks[half])))], ["half", "value", "fp"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for half, value, fp, inside in _runs(batches, crowd):
            first = np.flatnonzero(np.concatenate([[True], (half[1:] != half[:-1]) | (value[1:] != value[:-1])]))
            sizes = np.diff(first, append=len(fp))
            if inside:  # the rest of a crowd, however small
                a, b = [fp[:sizes[0]]], [fp[:sizes[0]]]
                first, sizes = first[1:], sizes[1:]
            else:
                a, b = [], []
            pair = first[sizes == 2]  # most groups that have more than one member
            near = np.bitwise_count(fp[pair].view(np.uint64) ^ fp[pair + 1].view(np.uint64)) <= distance
            a.append(fp[pair[near] + 1])
            b.append(fp[pair[near]])
            for start, size in zip(first[sizes > 2], sizes[sizes > 2]):
                members = fp[start:start + size]
                if size <= crowd:
                    one, other = _links_within(members, distance)
                    a.append(one)
                    b.append(other)
                else:
                    a.append(members)  # linked with itself: to be sent to its whole ball
                    b.append(members)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    met = (fps.select("fp").distinct().mapInArrow(spread_halves, "half long, value long, fp long")
           .repartition("half", "value").sortWithinPartitions("half", "value", "fp"))
    found = write_once(met.mapInArrow(compare, "a long, b long").distinct(), "links")
    crowded = found.filter("a = b").select(F.col("a").alias("fp"))
    return found.filter("a <> b").union(_link_by_whole_balls(crowded, distance))


def _link_by_whole_balls(fps: DataFrame, distance: int) -> DataFrame:
    """Links between the fingerprints that share a value within half of ``distance`` of each."""
    near = ball(range(64), distance // 2)
    far = ball(range(64), distance - distance // 2)

    def spread_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                fp = batch.column("fp").to_numpy()[start:start + 64]
                for side, masks in enumerate([near] if len(near) == len(far) else [near, far]):
                    values = (fp.view(np.uint64)[:, None] ^ masks).ravel().view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values), pa.array(np.repeat(fp, len(masks))), pa.array(np.full(len(values), side))],
                        ["value", "fp", "side"])

    at = fps.mapInArrow(spread_whole, "value long, fp long, side long")
    least = at.filter("side = 0").groupBy("value").agg(F.min("fp").alias("b"))
    return (at.join(least, "value").filter("fp <> b").select(F.col("fp").alias("a"), "b").distinct())


def group_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """The group of every fingerprint that has another within ``distance`` bits: columns fp and linked_fp.

    ``linked_fp`` is one fingerprint of the group, the same for all. Fingerprints not in the
    result are alone.
    """
    links = link_fingerprints(prints, distance)
    return connected_components(links, "a", "b").select(F.col("node").alias("fp"), F.col("component").alias("linked_fp"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The near-duplicate group of every document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id among all documents that can be reached over
    fingerprints at most ``distance`` bits apart. One row per row of ``docs``, which needs doc_id and
    text. Null, empty and blank texts have fingerprint zero and are linked like any other.
    A null id never is the smallest; a group with null ids alone has a null component.
    """
    prints = write_once(fingerprint_texts(docs, ["doc_id"], shingle_words).select("doc.doc_id", "fp"), "fingerprints")
    groups = group_fingerprints(prints, distance)
    ids = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    labelled = ids.join(groups, "fp", "left").withColumn("linked_fp", F.coalesce("linked_fp", "fp"))
    least = labelled.groupBy("linked_fp").agg(F.min("least").alias("component_id"))
    component = labelled.join(least, "linked_fp").select("fp", "component_id")
    return prints.join(component, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, with all its columns: the one with the smallest doc_id.

    Of repeated rows with that id one stays. A row with a null id stays only if its group has
    no other.
    """
    prints = write_once(fingerprint_texts(docs, docs.columns, shingle_words)
                        .withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    rank = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("row"))
    first = prints.groupBy("fp").agg(F.min(rank).alias("first"))
    groups = group_fingerprints(prints, distance)
    kept = (first.join(groups, "fp", "left").groupBy(F.coalesce("linked_fp", "fp").alias("group"))
            .agg(F.min("first").alias("first")).select("first.row"))
    return prints.join(kept, "row", "left_semi").select("doc.*")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
