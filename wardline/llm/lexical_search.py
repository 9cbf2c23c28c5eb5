"""Ranked search: the documents that share the weightiest terms with each query.

The index is a table of segments, each with the posting lists of a few thousand documents. A search
keeps the best documents found so far for each query, and skips documents that cannot reach the last of them. What a document can
still gain from two frequent terms is bounded by their intersection list, which knows the highest joint impact. The bound is tighter
than the sum of two separate maxima, since few documents are at the top of both lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.common import read_table, spread, text_slices, texts_as_bytes, write_once

BEST = 10
SEGMENT_BYTES = 8 << 20
# Terms of queries sent to the tasks at a time; more queries are searched in several passes.
BLOCK_TERMS = 500_000
# The most frequent query terms of a segment have an intersection list for each two of them.
PAIRED_TERMS = 24

# A text's bytes in lower case, with every ASCII character but letters and digits as a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def build_index(docs: DataFrame) -> DataFrame:
    """Segments of an index over the texts: one row for the texts of about ``SEGMENT_BYTES``.

    doc_ids and lengths (terms in the text) describe the documents; terms and found (documents with the
    term) the posting lists, which lie end to end in places (positions in doc_ids) and counts.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SEGMENT_BYTES):
            words = [terms_of(t) for t in texts_as_bytes(batch.column("text"))]
            lengths = np.array([len(w) for w in words], np.int64)
            numbers: dict[bytes, int] = {}
            term = np.fromiter((numbers.setdefault(w, len(numbers)) for some in words for w in some), np.int64, int(lengths.sum()))
            postings, counts = np.unique(term * len(words) + np.repeat(np.arange(len(words)), lengths), return_counts=True)
            term, place = np.divmod(postings, len(words))
            row = {"doc_ids": batch.column("doc_id").to_pylist(), "lengths": lengths, "terms": [t.decode() for t in numbers],
                   "found": np.bincount(term, minlength=len(numbers)), "places": place.astype(np.int32), "counts": counts.astype(np.int32)}
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.list_(t)) for v, t in zip(row.values(), types)], list(row))

    frame = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return frame.mapInArrow(index, "doc_ids array<long>, lengths array<long>, terms array<string>, found array<long>, "
                                   "places array<int>, counts array<int>")


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of every query: item_id and term. Rows with one item_id are one query."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [sorted(set(terms_of(t))) for t in texts_as_bytes(batch.column("text"))]
            row, _ = spread(np.array([len(f) for f in found], np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(row)),
                                              pa.array([t.decode() for f in found for t in f], pa.string())], ["item_id", "term"])

    frame = queries.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return frame.mapInArrow(split, "item_id string, term string").distinct()


class Segment:
    """The posting lists of the query terms in one segment, with their impacts and pair bounds."""

    def __init__(self, row: dict[str, pa.Scalar], weights: dict[str, int], documents: int, length: int):
        self.size = len(row["doc_ids"])
        # A missing id ranks after all others.
        self.ids = row["doc_ids"].values.fill_null(np.iinfo(np.int64).max).to_numpy()
        norm = 10 + 90 * row["lengths"].values.to_numpy() * documents // max(length, 1)
        found, places, counts = (row[c].values.to_numpy() for c in ("found", "places", "counts"))
        ends = np.cumsum(found)
        self.lists: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for i, term in enumerate(row["terms"].values.to_pylist()):
            if term in weights:
                part = slice(ends[i] - found[i], ends[i])
                place, count = places[part], counts[part].astype(np.int64)
                self.lists[term] = place, weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm[place]))
        self.most = {t: int(impact.max()) for t, (_, impact) in self.lists.items()}
        frequent = sorted(self.lists, key=lambda t: -len(self.lists[t][0]))[:PAIRED_TERMS]
        self.whole = {t: self._spread(t) for t in frequent}
        self.joint = cache(self._joint)

    def _spread(self, term: str) -> np.ndarray:
        impacts = np.zeros(self.size, np.int64)
        impacts[self.lists[term][0]] = self.lists[term][1]
        return impacts

    def _joint(self, a: str, b: str) -> int:
        """The most that one document gains from two frequent terms, by their intersection list."""
        both = np.intersect1d(self.lists[a][0], self.lists[b][0], assume_unique=True)
        together = int((self.whole[a][both] + self.whole[b][both]).max()) if len(both) else 0
        return max(together, self.most[a], self.most[b])

    def bounds(self, terms: list[str]) -> list[tuple[int, list[str]]]:
        """The terms alone or in pairs, with the most a document gains from each, in ascending order.

        Pairs are taken by how much they save over two separate maxima.
        """
        frequent = sorted(t for t in terms if t in self.whole)
        saved = sorted(((self.joint(a, b) - self.most[a] - self.most[b], a, b) for a, b in combinations(frequent, 2)))
        left, units = set(terms), []
        for gain, a, b in saved:
            if gain < 0 and a in left and b in left:
                left -= {a, b}
                units.append((self.joint(a, b), [a, b]))
        return sorted(units + [(self.most[t], [t]) for t in left])

    def search(self, terms: list[str], least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of all documents that score at least ``least``, and perhaps of some others."""
        units = self.bounds([t for t in terms if t in self.lists])
        reach = np.cumsum([0, *(bound for bound, _ in units)])
        # Documents with none of the terms from here on can't reach the least score.
        needed = int(np.searchsorted(reach[1:], least))
        scores = np.zeros(self.size, np.int64)
        for _, some in units[needed:]:
            for term in some:
                place, impact = self.lists[term]
                scores[place] += impact
        at = np.flatnonzero(scores)
        scores = scores[at]
        for k in range(needed - 1, -1, -1):
            open_ = scores + reach[k + 1] >= least
            at, scores = at[open_], scores[open_]
            for term in units[k][1]:
                if term in self.whole:
                    scores += self.whole[term][at]
                else:
                    place, impact = self.lists[term]
                    nth = np.minimum(np.searchsorted(place, at), len(place) - 1)
                    scores += np.where(place[nth] == at, impact[nth], 0)
        return self.ids[at], scores


def _blocks(terms: DataFrame, block_terms: int) -> Iterator[list[tuple[str | None, list[str], list[int]]]]:
    """Queries (id, terms, documents with each term), read one at a time, in blocks of about ``block_terms`` terms."""
    block, size = [], 0
    for item_id, found in terms.groupBy("item_id").agg(F.collect_list(F.struct("term", "df"))).toLocalIterator():
        block.append((item_id, [t for t, _ in found], [df for _, df in found]))
        size += len(found)
        if size >= block_terms:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``best`` highest-scoring documents of every query: item_id, rank (from 1), doc_id and score.

    A score sums, over the query's distinct terms, the term's weight times a share that grows with its
    occurrences in the document and falls with the document's length. Equal scores rank by ascending doc_id, a null id last.
    Only documents with a score above 0 appear. Null and empty texts have no terms. Repeated rows
    of a document are ranked one by one, and repeated rows of a query are one query.
    """
    spark = docs.sparkSession
    # A reader holds a row group at a time, so each segment is one.
    index = write_once(build_index(docs), "index", **{"parquet.block.row.count.limit": 1})
    totals = index.select(F.size(F.filter("lengths", lambda n: n > 0)).alias("n"),
                          F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("length"))
    documents, length = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("length"), F.lit(0))).first()
    asked = write_once(query_terms(queries), "queries")
    found = index.select(F.explode(F.arrays_zip("terms", "found")).alias("t")).select(F.col("t.terms").alias("term"), "t.found")
    df = found.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("found").alias("df"))

    def search_block(block: list[tuple[str | None, list[str], list[int]]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights = {t: floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for _, ts, ns in shared.value for t, n in zip(ts, ns)}
            tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(shared.value)
            for batch in batches:
                for row in range(batch.num_rows):
                    segment = Segment({c: batch.column(c)[row] for c in batch.schema.names}, weights, documents, length)
                    for i, (_, terms, _) in enumerate(shared.value):
                        ids, scores = tops[i]
                        more, new = segment.search(terms, int(scores[-1]) if len(scores) == best else 1)
                        ids, scores = np.concatenate([ids, more]), np.concatenate([scores, new])
                        order = np.lexsort([ids, -scores])[:best]
                        tops[i] = ids[order], scores[order]
            query, _ = spread(np.array([len(ids) for ids, _ in tops], np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array([shared.value[q][0] for q in query], pa.string()), *(pa.array(np.concatenate(c)) for c in zip(*tops))],
                ["item_id", "doc_id", "score"])

        return index.mapInArrow(search, "item_id string, doc_id long, score long").filter("score > 0")

    results = None
    for block in _blocks(asked.join(df, "term"), block_terms):
        new = search_block(block)
        results = new if results is None else results.union(new)
    if results is None:
        return spark.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = results.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.select("item_id", "rank", F.expr("nullif(doc_id, 9223372036854775807)").alias("doc_id"), "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of a folder that resemble each benchmark item most."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
