"""Near duplicates by the word pairs that documents share.

A MinHash signature stands for the set of two-word shingles of a text. Texts whose signatures
agree in a whole band are candidates. Their signatures are then compared batch by batch:
after each batch, a pair is given up once the posterior probability that it is similar enough has fallen
below a chosen chance of missing it. The pairs that remain are confirmed on the full sets.

Groups of copies give no list of all their pairs. Texts with equal sets are one node, and the nodes that meet in a
band are first compared with one of them. Where that leaves several components, the likeliest pairs between them are
compared by a larger sketch of their sets, and only one link between two components is passed on to be confirmed. Where
such a link fails, its band is gone through again without it, and each time more links are confirmed at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardline.llm.common import deal_in_cells, read_table, text_slices, texts_as_bytes, whole_cells, write_once
from wardline.llm.components import connected_components

# Least similarity of linked sets, in percent of their union.
PERCENT = 80
# 30 bands of 5 hashes miss a pair of 80 % with a probability of 7 in a million.
BANDS = 30
BAND_HASHES = 5
# The low bits of a band's value, which hold its position in the signature.
NTH = 31
# Hashes compared before each decision.
BATCH = 30
# Chance of giving up a similar pair at one decision.
MISS = 1e-6
# The least hashes of a set that are compared last; a set with no more than these is compared whole.
SKETCH = 512
# A crowded band value is cut into parts of this many nodes.
CROWD = 2048
# How many times more links of a band are confirmed at once each time that one has failed.
MORE_LINKS = 8
# Texts compared with one copy of their partner's text.
TABLE_TEXTS = 1000
MAX_WORDS = 600_000

_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, BANDS * BAND_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """The 64-bit hash of every word asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxh64_intdigest(word)
        return value


def split_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()  # both treat ASCII characters only


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct hashes of all pairs of neighbouring words, given as hashes; a single word is its own."""
    if len(words) > 1:
        words = (words[:-1] ^ (words[:-1] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    mixed = (words ^ (words >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def signature(values: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set that isn't empty, as 32-bit numbers."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for start in range(0, len(values), 1 << 13):
        np.minimum(least, (values[start:start + (1 << 13)] * _FACTORS[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def band_values(signatures: np.ndarray) -> np.ndarray:
    """The hashed values of the bands of each signature, with the band's position in the low bits."""
    values = signatures.astype(np.uint64).reshape(len(signatures), BANDS, BAND_HASHES)
    nth = np.arange(BANDS, dtype=np.uint64)
    band = np.broadcast_to(nth, (len(signatures), BANDS)).copy()
    for k in range(BAND_HASHES):
        band = (band ^ (band >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k]
    return ((band ^ (band >> np.uint64(31))) & ~np.uint64(NTH) | nth).view(np.int64)


def _shingle_sets(texts: pa.Array, known: _WordHashes) -> Iterator[np.ndarray]:
    for text in texts_as_bytes(texts):
        if len(known) > MAX_WORDS:
            known.clear()
        words = split_words(text)
        yield shingles(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))


def _sign(docs: DataFrame) -> DataFrame:
    """Every row with its set: row, doc_id, text, n (size of the set), set (a digest of it) and bands (their values)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in text_slices(batches):
            signed = [(len(s), blake2b(s, digest_size=16).digest(), band_values(signature(s)[None]).tobytes() if len(s) else b"")
                      for s in _shingle_sets(batch.column("text"), known)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, zip(*signed))],
                                             [*batch.schema.names, "n", "set", "bands"])

    frame = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    doc_id = frame.schema["doc_id"].dataType.simpleString()
    return (frame.mapInArrow(sign, f"doc_id {doc_id}, text string, n long, set binary, bands binary")
            .withColumn("row", F.monotonically_increasing_id()))


def _with_sketches(rows: DataFrame) -> DataFrame:
    """Add short forms of each text's set, which isn't empty, and its least hashes as ``sketch``.

    ``signature`` keeps a byte of each least value: pairs agree a little more often by it, never less. ``marks`` keeps 32 bits
    of each band. Few texts meet others, so both are worked out again here instead of being stored and moved for all.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in text_slices(batches):
            short = [(least.astype(np.uint8).tobytes(), (band_values(least[None]) >> 32).astype(np.int32).tobytes(),
                      (s[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes())
                     for s in _shingle_sets(batch.column("text"), known) for least in [signature(s)]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.binary()) for c in zip(*short))],
                                             [*batch.schema.names, "signature", "marks", "sketch"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(sketch, f"{columns}, signature binary, marks binary, sketch binary")


@cache
def least_agreement(n: int, percent: int = PERCENT, miss: float = MISS) -> int:
    """How many of ``n`` compared hashes must agree for a pair to stay.

    With every similarity equally likely beforehand, the posterior after ``m`` of ``n`` hashes agreed is a beta
    distribution, and its part above the limit is a binomial sum.
    """
    p, above, m = percent / 100, 0.0, -1
    while above < miss:
        m += 1
        above += exp(lgamma(n + 2) - lgamma(m + 1) - lgamma(n + 2 - m) + m * log(p) + (n + 1 - m) * log1p(-p)) if p < 1 else m == n
    return m


def may_be_similar(one: np.ndarray, other: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of signature rows ``one[a]`` and ``other[b]`` pass every batch: their positions and equal hashes."""
    left, agreed = np.arange(len(a)), np.zeros(len(a), np.int64)
    for start in range(0, len(_FACTORS), BATCH):
        part = slice(start, start + BATCH)
        agreed += (one[a[left], part] == other[b[left], part]).sum(axis=1)
        stays = agreed >= least_agreement(start + BATCH, percent)
        left, agreed = left[stays], agreed[stays]
    return left, agreed


def compare_sketches(one: np.ndarray, one_n: int, other: np.ndarray, other_n: int, percent: int) -> tuple[bool, bool]:
    """Whether two sets of these sizes may be similar enough by their least hashes, and whether they probably are."""
    both = int((other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one).sum())
    if max(one_n, other_n) <= SKETCH:
        # Sketches keep 32 bits of a hash, so a set may seem to share one element less than it does.
        likely, certain = (100 * (both + more) >= percent * (one_n + other_n - both - more) for more in (1, 0))
        return likely, certain
    end = min(s[-1] for s, n in ((one, one_n), (other, other_n)) if n > SKETCH)
    seen = int(np.searchsorted(one, end, side="right") + np.searchsorted(other, end, side="right")) - both
    return both >= least_agreement(seen, percent), 100 * both >= percent * seen


def _as_rows(column: pa.Array, width: int = len(_FACTORS), kind: type = np.uint8) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _shared_bands(signed: DataFrame, sets: DataFrame) -> DataFrame:
    """The nodes that agree with another in a whole band: band (its value) and node.

    Sets are told apart by a hash, so that nothing but band and hash is shuffled, and only once.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Copies of a text in one batch count once.
            hashed, rows = np.unique(batch.column("hashed").to_numpy(), return_index=True)
            band = np.frombuffer(b"".join(batch.column("bands").take(pa.array(rows)).to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(band), pa.array(np.repeat(hashed, BANDS))], ["band", "hashed"])

    hashed = F.xxhash64("set").alias("hashed")
    bands = signed.filter("n > 0").select(hashed, "bands").mapInArrow(cut, "band long, hashed long").repartition("band")
    shared = bands.groupBy("band").agg(F.min("hashed").alias("low"), F.max("hashed").alias("high")).filter("low <> high")
    met = write_once(bands.join(shared, "band").select("band", "hashed").distinct(), "met")
    return met.join(sets.select(hashed, "node"), "hashed").select("band", "node")


def _likely_pairs(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that stay after all signature batches."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = np.arange(batch.num_rows)
            stays, _ = may_be_similar(_as_rows(batch.column("a_signature")), _as_rows(batch.column("b_signature")), each, each, percent)
            yield batch.select(["a", "b"]).take(pa.array(stays))

    def end(name: str) -> DataFrame:
        return sketched.select(F.col("node").alias(name), F.col("n").alias(f"{name}_n"), F.col("signature").alias(f"{name}_signature"))

    sizes = 100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")
    return pairs.join(end("a"), "a").join(end("b"), "b").filter(sizes).select(
        "a", "b", "a_signature", "b_signature").mapInArrow(test, "a long, b long")


class _Cell:
    """The nodes that meet in a band, or in two parts of a crowded one, in the order of their ids."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        self.node, self.component, self.n, self.part, self.across, self.band = (
            table.column(c).to_numpy() for c in ("node", "component", "n", "part", "across", "band"))
        self.signatures = _as_rows(table.column("signature"))
        self.marks = _as_rows(table.column("marks"), BANDS, np.int32)
        self.sketches = table.column("sketch")
        self.tried = table.column("tried")

    def pairs(self, percent: int) -> np.ndarray:
        """Rows a, b and equal hashes of the untried pairs of two components that pass all batches.

        A pair that agrees in several bands belongs to the first of them.
        """
        every, found = np.arange(len(self.node))[None, :], [np.zeros((3, 0), np.int64)]
        for first in range(0, len(self.node), 64):
            i = np.arange(first, min(first + 64, len(self.node)))[:, None]
            new = ((i < every) & (self.component[i] != self.component) & (~self.across[i] | (self.part[i] != self.part))
                   & (100 * np.minimum(self.n[i], self.n) >= percent * np.maximum(self.n[i], self.n)))
            for row, others in zip(new, self.tried.slice(first, len(i)).to_pylist()):
                if others:
                    place = np.minimum(np.searchsorted(self.node, others), len(self.node) - 1)
                    row[place[self.node[place] == others]] = False
            a, b = np.nonzero(new)
            a += first
            stays, agreed = may_be_similar(self.signatures, self.signatures, a, b, percent)
            a, b = a[stays], b[stays]
            before = int(self.band[0]) & NTH
            same = (self.marks[a, :before] == self.marks[b, :before]).any(axis=1)
            found.append(np.stack([a, b, agreed])[:, ~same])
        return np.concatenate(found, axis=1)

    def links(self, percent: int, spare: int) -> Iterator[tuple[int, int, bool]]:
        """Likely pairs that connect all components which likely pairs connect, the likeliest first.

        A pair whose sketches leave it just below the limit may yet be similar. It comes with False, and
        connects nothing here. So do the first ``spare`` pairs: others are listed beside them, in case they fail.
        """
        a, b, agreed = self.pairs(percent)
        order = np.argsort(-agreed, kind="stable")
        a, b = a[order], b[order]
        component, some = self.component.copy(), 256
        while len(a):
            for i, j in zip(a[:some].tolist(), b[:some].tolist()):
                if component[i] != component[j]:
                    possible, probable = compare_sketches(self._sketch(i), self.n[i], self._sketch(j), self.n[j], percent)
                    connects = probable and spare <= 0
                    if connects:
                        component[component == component[j]] = component[i]
                    if possible:
                        spare -= probable
                        yield self.node[i], self.node[j], connects
            a, b = a[some:], b[some:]
            apart = component[a] != component[b]
            a, b, some = a[apart], b[apart], 2 * some

    def _sketch(self, row: int) -> np.ndarray:
        return np.frombuffer(self.sketches[row].as_buffer(), np.uint32)


def _likely_across(open_bands: DataFrame, sketched: DataFrame, tried: DataFrame, percent: int, crowd: int, spare: int) -> DataFrame:
    """Pairs (a, b) to confirm between components, with their band and whether they connect their components there.

    ``open_bands`` has a row for every node of every band: band, node and component. ``tried`` lists for a node those that it has
    been compared with already. The first ``spare`` pairs of a band connect nothing.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in whole_cells(batches, crowd):
            starts = np.flatnonzero(np.diff(number, prepend=-1)).tolist()
            bands = table.column("band").to_numpy()
            found = [(*pair, bands[start]) for start, stop in zip(starts, [*starts[1:], len(number)])
                     for pair in _Cell(table.slice(start, stop - start)).links(percent, spare)]
            columns = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.bool_(), pa.int64()))],
                                             ["a", "b", "connects", "band"])

    # Cells are dealt before the sketches join, which are then moved once for each cell.
    dealt = deal_in_cells(open_bands, "band", "node", crowd).join(sketched, "node").join(tried, "node", "left").select(
        "cell", "part", "across", "band", "node", "component", "n", "signature", "marks", "sketch", "tried")
    return dealt.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(
        search, "a long, b long, connects boolean, band long")


def _confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    The texts compared with one partner ``a`` follow its text in a task, which holds one set at a
    time. If they are many, they are dealt to several tasks, each with a copy of that text.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        own, own_n = np.zeros(0, np.int64), 0
        for batch in text_slices(batches):
            found = []
            for a, row, n, text in zip(*(batch.column(c).to_pylist() for c in ("a", "row", "n")), texts_as_bytes(batch.column("text"))):
                words = split_words(text)
                if a == row:
                    numbers = {w: i + 1 for i, w in enumerate(dict.fromkeys(words))}
                known = np.fromiter((numbers.get(w, 0) for w in words), np.int64, len(words))
                both_known = (known[:-1] > 0) & (known[1:] > 0)
                held = np.unique((known[:-1] << 32 | known[1:])[both_known]) if len(words) > 1 else known << 32
                if a == row:
                    own, own_n = held, n
                    continue
                both = len(np.intersect1d(own, held, assume_unique=True))
                if 100 * both >= percent * (own_n + n - both):
                    found.append((a, row))
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"])

    tables = pairs.groupBy("a").agg(F.ceil(F.count("*") / TABLE_TEXTS).alias("tables"))
    dealt = pairs.join(tables, "a").withColumn("table", F.pmod(F.xxhash64("b"), F.col("tables")))
    seats = dealt.select("a", "table", F.col("b").alias("row")).union(dealt.select("a", "table", F.col("a").alias("row")).distinct())
    seated = seats.join(texts.select("row", "n", "text"), "row").repartition("a", "table")
    return seated.sortWithinPartitions("a", "table", F.col("row") != F.col("a")).select("a", "row", "n", "text").mapInArrow(
        compare, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = PERCENT, crowd: int = CROWD) -> DataFrame:
    """Groups of documents whose sets of two-word shingles overlap by ``percent`` or more of their union.

    Returns one row per row of ``docs``: doc_id; n_shingles, the size of its set; component_id, the
    smallest doc_id that can be reached over linked documents, its own included; and kept, whether that is its own.
    A text of one word is a set of that word. Null, empty and blank texts have an empty set and are linked with
    nothing. Repeated rows are linked, as equal texts are. A row with a null id counts in its group, but a null is never the
    smallest id; a group of null ids has a null component and is kept.
    """
    signed = write_once(_sign(docs), "signed", compression="zstd")
    sets = signed.filter("n > 0").groupBy("set").agg(F.min("row").alias("node"), F.min("doc_id").alias("least"))
    sets = write_once(sets, "sets")
    shared = write_once(_shared_bands(signed, sets), "bands")

    # Written first, so that a short list is sent to the texts and not the texts to the list.
    met = write_once(shared.select(F.col("node").alias("row")).distinct(), "met")
    texts = write_once(_with_sketches(signed.select("row", "n", "text").join(met, "row")), "texts", compression="zstd")
    sketched = texts.select(F.col("row").alias("node"), "n", "signature", "marks", "sketch")

    firsts = shared.groupBy("band").agg(F.min("node").alias("a"))
    stars = shared.join(firsts, "band").filter("node <> a").select("a", F.col("node").alias("b")).distinct()
    tried = write_once(_likely_pairs(stars, sketched, percent), "pairs")
    links = write_once(_confirm(tried, texts, percent), "links")
    joined = write_once(connected_components(links, "a", "b"), "joined")
    bands, spare = shared, 0
    while not bands.isEmpty():
        placed = bands.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
        # Where only two nodes meet, their pair was among the stars.
        still_open = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                F.count("*").alias("nodes")).filter("low <> high and nodes > 2")
        placed = write_once(placed.join(still_open.select("band"), "band"), "bands")
        others = tried.groupBy(F.col("a").alias("node")).agg(F.collect_list("b").alias("tried"))
        found = write_once(_likely_across(placed, sketched, others, percent, crowd, spare), "pairs")
        if found.isEmpty():
            break
        pairs = found.select("a", "b").distinct()
        new = write_once(_confirm(pairs, texts, percent), "links")
        if not new.isEmpty():
            known = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
            joined = write_once(connected_components(known.union(new), "a", "b"), "joined")
        # A link that fails may have kept other pairs of its band from being tried.
        failed = found.filter("connects").join(new, ["a", "b"], "left_anti").select("band").distinct()
        bands = write_once(placed.select("band", "node").join(failed, "band"), "bands")
        tried, spare = tried.union(pairs), max(1, spare) * MORE_LINKS

    groups = sets.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    found = signed.select("doc_id", "n", "set").join(groups.join(least, "component").select("set", "component_id"), "set", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents among all documents of a folder."""
    return similar_documents(read_table(spark, folder, "documents"))
