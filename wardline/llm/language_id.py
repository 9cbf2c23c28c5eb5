"""Language identification with Bloom filters that hold one bit per language.

A filter slot is a bit mask over languages. An n-gram's slots, combined with AND, give all
languages that contain it at once. The language with the most n-grams in a text wins, after
the hits that its filter would give by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import fold, read_table, sample_per_class, text_slices, texts_as_str

NGRAM = 4
SLOTS_LOG2 = 20
HASHES = 2
# Labelled documents per language that the filters are filled from. The bound keeps them
# sparse however large the corpus is.
SAMPLE_PER_LANGUAGE = 2000
# An n-gram belongs to a language if at least this share of its labelled documents have it.
# Quotes and passages in another language would otherwise fill its filter with foreign n-grams.
MIN_DOCUMENT_SHARE = 0.01
UNKNOWN = "und"

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@cache
def _letters() -> np.ndarray:
    """For every code point its lower case if it is a letter, else 32."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for every n-gram of the texts, and the number of the text it is in.

    There is one n-gram per letter: it starts one character before, in lower case, with a
    space for everything that is no letter.
    """
    gap = " " * NGRAM
    codes = np.frombuffer((" " + gap.join(texts) + gap).encode("utf-32-le", "replace"), np.uint32)
    codes = _letters()[codes]
    at = np.flatnonzero(codes != 32)
    key = np.zeros(len(at), np.uint64)
    for k in range(NGRAM):
        key = key * _ODD[2] + codes[at + (k - 1)]
        key ^= key >> np.uint64(29)
    ends = np.cumsum([len(t) + NGRAM for t in texts]) + 1
    return key, np.searchsorted(ends, at, side="right")


def slots_of(keys: np.ndarray) -> list[np.ndarray]:
    """The filter slots of n-gram keys, one array for each hash function."""
    return [((keys * _ODD[i]) >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64) for i in range(HASHES)]


def _count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two equally long arrays, and how often each occurs."""
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[:len(a)])
    return a[first], b[first], np.diff(first, append=len(a))


class LanguageFilters:
    """Bloom filters of up to 64 languages in each of one or more slices of bit masks."""

    def __init__(self, languages: list[str], masks: np.ndarray):
        self.languages, self.masks = languages, masks
        fill = [float((masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean()) for i in range(len(languages))]
        self.chance = np.array(fill) ** HASHES

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text its n-grams, and those that each language has, without chance hits."""
        keys, text = ngrams(texts)
        slots = slots_of(keys)
        total = np.bincount(text, minlength=len(texts)).astype(float)
        hits = np.zeros((len(texts), len(self.languages)))
        for part, masks in enumerate(self.masks):
            found = masks[slots[0]]
            for slot in slots[1:]:
                found &= masks[slot]
            for i in range(64 * part, min(64 * part + 64, len(self.languages))):
                has = (found >> np.uint64(i % 64) & np.uint64(1)).astype(bool)
                hits[:, i] = np.bincount(text[has], minlength=len(texts))
        return total, np.maximum(0, hits - total[:, None] * self.chance) / np.maximum(1e-9, 1 - self.chance)


def learn_languages(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Fill the filters from documents with doc_id, text and lang.

    At most ``sample`` documents of each language are used, whole. What reaches the driver are
    the n-grams common in them, whose number the sample and ``MIN_DOCUMENT_SHARE`` bound.
    """
    chosen = sample_per_class(labelled, "lang", sample)
    sizes = {r["lang"]: r["n"] for r in chosen.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            keys, text = ngrams(texts_as_str(batch.column("text")))
            langs = np.array([languages.index(lang) for lang in batch.column("lang").to_pylist()])
            keys, text, _ = _count_pairs(keys, text)
            keys, lang, n = _count_pairs(keys, langs[text])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(lang.astype(np.int32)), pa.array(n)], ["key", "lang", "n"])

    texts = (labelled.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")  # at most ``sample`` ids a language
             .select("text", "lang"))
    masks = np.zeros((max(1, -(-len(languages) // 64)), 1 << SLOTS_LOG2), np.uint64)
    if languages:
        needed = F.create_map(*(F.lit(x) for i, lang in enumerate(languages)
                                for x in (i, MIN_DOCUMENT_SHARE * sizes[lang])))
        common = (texts.mapInArrow(count, "key long, lang int, n long")
                  .groupBy("key", "lang").agg(F.sum("n").alias("n")).filter(F.col("n") >= needed[F.col("lang")])
                  .select("key", "lang").toArrow())
        keys, langs = common["key"].to_numpy().view(np.uint64), common["lang"].to_numpy()
        for slot in slots_of(keys):
            np.bitwise_or.at(masks, (langs // 64, slot), np.uint64(1) << (langs % 64).astype(np.uint64))
    return LanguageFilters(languages, masks)


def identify_languages(docs: DataFrame, filters: LanguageFilters, keep: list[str]) -> DataFrame:
    """Predict the language of every text.

    Returns one row per row of ``docs``: ``doc``, a struct of the columns ``keep``; lang_pred,
    a language of ``filters``; and score, its share of the n-grams found in all languages. A
    text that is null or has no letter is ``und`` with score 0. One whose n-grams no language
    has gets the first language with score 0; so do ties the first of their languages.
    """
    model = docs.sparkSession.sparkContext.broadcast(filters)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = model.value
        names = [*filters.languages, UNKNOWN]
        for batch in text_slices(batches):
            total, hits = filters.count(texts_as_str(batch.column("text")))
            if filters.languages:
                best = np.where(total > 0, hits.argmax(axis=1), len(names) - 1)
                score = hits.max(axis=1) / np.maximum(1e-9, hits.sum(axis=1))
            else:
                best, score = np.zeros(len(total), int), np.zeros(len(total))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array([names[i] for i in best], pa.string()), pa.array(score)],
                ["doc", "lang_pred", "score"])

    frame = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), F.col("text").cast("string").alias("text"))
    return frame.mapInArrow(identify, f"doc {frame.schema['doc'].dataType.simpleString()}, lang_pred string, score double")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of a folder, learned from four fifths of them.

    Documents whose fold is 0 are held out: neither their text nor their language is learned from.
    """
    docs = read_table(spark, folder, "documents")
    filters = learn_languages(docs.filter(fold("doc_id", 5) != 0).select("doc_id", "text", "lang"))
    return identify_languages(docs, filters, ["doc_id"]).select(
        "doc.doc_id", (fold("doc.doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
