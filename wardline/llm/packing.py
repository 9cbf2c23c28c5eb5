"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut at multiples of its length; what is left of
each is packed by its length alone. Only the number of pieces of each length reaches
the driver, at most one row per possible length. There the lengths are placed longest
first, each into the sequence with the most room (shortest pack first), as counted
patterns and not one by one. The pieces then find their place in the patterns by their
rank among the pieces of the same length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.common import read_table, text_slices, texts_as_str, write_once
from wardline.llm.tokenizing import WordTable, lower_case_words, tokenizer_path, word_bpe_encoder

SEQUENCE_TOKENS = 4096
END_ID = 2


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of piece lengths and how many sequences follow each.

    ``histogram`` counts the pieces of each length, none longer than ``capacity``. Every
    piece is in exactly one sequence. The work depends on the number of different
    lengths, not on the number of pieces.
    """
    open_packs: list[tuple[int, int, int, tuple[int, ...]]] = []  # heap: most room first
    full: dict[tuple[int, ...], int] = {}
    made = 0

    def put(room: int, count: int, lengths: tuple[int, ...]) -> None:
        nonlocal made
        if room:
            made += 1
            heapq.heappush(open_packs, (-room, made, count, lengths))
        else:
            full[lengths] = full.get(lengths, 0) + count

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and open_packs and -open_packs[0][0] >= length:
            room, _, count, lengths = heapq.heappop(open_packs)
            room = -room
            # Many pieces of one short length fill each pack with as many as it can take.
            each = max(1, min(room // length, left // count))
            used = min(count, left // each)
            put(room - each * length, used, lengths + (length,) * each)
            if used < count:
                put(room, count - used, lengths)
            left -= used * each
        if left:
            each = min(capacity // length, left)
            put(capacity - each * length, left // each, (length,) * each)
            if rest := left % each:
                put(capacity - rest * length, 1, (length,) * rest)
    for _, _, count, lengths in open_packs:
        full[lengths] = full.get(lengths, 0) + count
    return sorted(((n, lengths) for lengths, n in full.items()), key=lambda x: x[1], reverse=True)


def _slots(packs: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), ordered by length and rank.

    The pieces of a length with ranks from ``first rank`` up to the next row's lie in
    consecutive sequences, each at ``offset``.
    """
    rows, taken, sequence = [], {}, 0
    for count, lengths in packs:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            rows.append((length, rank, sequence, offset))
            taken[length] = rank + count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
               with_ids: bool = False) -> DataFrame:
    """Tokenize every text, add ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    Columns: doc_id, start, length, ids_crc32, doc_tokens; ``part`` and ``nth``, which
    number the pieces of one length within one task; and ``ids`` if asked for.
    """
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
              ("doc_tokens", pa.int64()), ("part", pa.int64()), ("nth", pa.int64())]
    schema = pa.schema(fields + ([("ids", pa.list_(pa.int32()))] if with_ids else []))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTable(word_bpe_encoder(tokenizer))
        seen = np.zeros(capacity + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in text_slices(batches):
            rows: list[list] = [[] for _ in schema]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_as_str(batch.column("text"))):
                words.renew()
                ids = np.append(words.token_ids(words.numbers(lower_case_words(text))), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    values = (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), part,
                              int(seen[len(piece)]), piece.astype(np.int32))
                    seen[len(piece)] += 1
                    for column, value in zip(rows, values):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, schema)], schema=schema)

    ddl = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, nth long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(cut, ddl + (", ids array<int>" if with_ids else ""))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """Pack the token ids of every document into sequences of at most ``capacity`` ids.

    ``docs`` needs doc_id and text; other columns are ignored. Each row of ``docs`` is a
    document of its own, repeated rows and null ids included. A null or empty text has
    the end id alone. The result has one row per piece: doc_id, start (ids of the document
    before it), length, ids_crc32, doc_tokens, sequence_id and offset (place in the
    sequence), and ``ids`` if asked for. Sequences are filled from 0 without gaps. An
    empty table gives an empty result.
    """
    pieces = write_once(cut_pieces(docs, tokenizer, capacity, end_id, with_ids), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (pieces.join(counts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"),
                          ["length", "part"])
              .withColumn("sequence_id", F.col("earlier") + F.col("nth")).drop("earlier", "nth", "part"))
    # One row per length, so never more than ``capacity``.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = _slots(plan_packs(histogram, capacity))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "sequence_id"))
            row = np.searchsorted(starts, length << 48 | rank, side="right") - 1
            found = {"sequence_id": pa.array(slots[row, 2] + rank - slots[row, 1]), "offset": pa.array(slots[row, 3])}
            yield pa.RecordBatch.from_arrays([found[c] if c in found else batch.column(c) for c in columns], columns)

    ddl = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return ranked.mapInArrow(place, ddl + (", ids array<int>" if with_ids else ""))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All of a folder's documents packed into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
