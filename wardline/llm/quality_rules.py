"""Quality rules: word and line counts of each text, and how well a public vocabulary fits it.

A vocabulary splits ordinary prose of a language into tokens of a steady average length.
Markup, symbol noise, upper-case runs and broken encodings need more tokens for the same
characters, fall back to single bytes, or use few tokens over and over. Each text is
measured with the same vocabulary and compared with the bulk of the texts of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read_table, text_slices, write_once
from wardline.llm.tokenizing import WordTable, tokenizer_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"

# How far a text may lie from the median of the texts of its language and length.
MIN_LENGTH_RATIO = 0.8
MAX_LENGTH_RATIO = 1.25
MIN_EVENNESS_RATIO = 0.91
MAX_EXTRA_BYTE_SHARE = 0.05
# Distinct texts whose median says what is usual; smaller groups are compared with a wider one.
MIN_TEXTS = 10

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, chars_per_token double, byte_share double, evenness double, script string")


def repeated_words(numbers: np.ndarray, size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or more."""
    if len(numbers) <= size:
        return 0
    windows = numbers
    for k in range(1, size):
        windows = np.unique(windows[:-1] << 32 | numbers[k:], return_inverse=True)[1]
    often = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(numbers), bool)
    for k in range(size):
        covered[k:k + len(often)] |= often
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def token_evenness(ids: np.ndarray) -> float:
    """Entropy of the tokens as a share of the most that so many tokens could have."""
    if len(ids) < 2:
        return 1.0
    counts = np.bincount(ids)
    share = counts[counts > 0] / len(ids)
    return float(-(share * np.log2(share)).sum() / np.log2(len(ids)))


def script_of(text: bytes) -> str:
    """A coarse script by the lead bytes of the text: latin, other, or none without letters."""
    lead = np.bincount(np.frombuffer(text, np.uint8) >> 3, minlength=32)
    ascii_letters, two_byte, more = lead[8:16].sum(), lead[24:28].sum(), lead[28:31].sum()
    if not ascii_letters + two_byte + more:
        return "none"
    return "latin" if ascii_letters >= two_byte + more else "other"


def measure_texts(docs: DataFrame, keep: list[str], vocabulary: str, lang: str | None = "lang") -> DataFrame:
    """The columns ``keep`` of ``docs``, as a struct ``doc``, and the measures of each text.

    ``lang`` names the column that holds a text's language, if there is one.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=vocabulary)
        is_byte = np.array([pieces.is_byte(i) for i in range(pieces.vocab_size())])
        words = WordTable(lambda new: pieces.encode([w.decode("utf-8", "replace") for w in new], num_threads=1))
        for batch in text_slices(batches):
            rows = []
            for value in batch.column("text"):
                text = (value.as_py() or "").encode("utf-8", "replace")
                words.renew()
                numbers = words.numbers(text.split())
                ids = words.token_ids(numbers)
                spaces = sum(text.count(c) for c in WHITE_SPACE)
                later_bytes = int((np.frombuffer(text, np.int8) < -64).sum())
                chars = len(text) - later_bytes - spaces
                rows.append((len(numbers), chars, sum(text.count(c) for c in SYMBOLS), repeated_lines(text),
                             repeated_words(numbers), len(ids), chars / max(1, len(ids)),
                             float(is_byte[ids].mean()) if len(ids) else 0.0, token_evenness(ids), script_of(text)))
            columns = [batch.column("doc"), batch.column("lang"), *(pa.array(c) for c in zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "lang", *names])

    names = [field.split()[0] for field in MEASURES.split(", ")]
    doc = F.struct(*(F.col(f"`{c}`") for c in keep))
    frame = docs.select(doc.alias("doc"), (F.col(lang) if lang else F.lit(None)).cast("string").alias("lang"),
                        F.col("text").cast("string").alias("text"))
    return frame.mapInArrow(measure, f"doc {frame.schema['doc'].dataType.simpleString()}, lang string, {MEASURES}")


def _usual_measures(good: DataFrame) -> DataFrame:
    """What is usual for each language, script and size class among ``good``, distinct texts that pass the base rules.

    A class with ``MIN_TEXTS`` texts of the language speaks for itself. Otherwise characters per token
    and byte share come from all texts of the language, or of the script if those are few too
    (``spread`` 2: languages differ among themselves, so the bands are twice as wide). Evenness comes from
    the nearest class with enough texts, with the entropy there in ``usual_entropy``, first of the language,
    then of the script.
    """
    # Among few texts the greater of two middle values counts: noise has the lower ones.
    median = lambda v: (F.when(F.count("*") >= MIN_TEXTS, F.percentile_approx(v, 0.5))
                        .otherwise(-F.percentile_approx(-F.col(v), 0.5)))
    names = F.array(F.struct(F.lit(False).alias("by_script"), F.col("language").alias("name")),
                    F.struct(F.lit(True).alias("by_script"), F.col("script").alias("name")))
    groups = (good.withColumn("entropy", F.col("evenness") * F.log2(F.greatest("n_tokens", F.lit(1))))
              .withColumn("group", F.explode(names))
              .withColumn("of_class", F.explode(F.array(F.col("size_class"), F.lit(None).cast("long"))))
              .groupBy("group", "of_class").agg(
                  F.count("*").alias("texts"), median("chars_per_token").alias("usual_chars_per_token"),
                  F.percentile_approx("byte_share", 0.5).alias("usual_byte_share"),
                  median("evenness").alias("usual_evenness"), median("entropy").alias("usual_entropy")))
    cell = ["language", "script", "size_class"]
    by_script, enough, whole = F.col("group.by_script"), F.col("texts") >= MIN_TEXTS, F.col("of_class").isNull()
    away = F.abs(F.col("of_class") - F.col("size_class"))
    # The lowest number wins; groups without one are not used.
    fit = F.when(~by_script & enough & (away == 0), 0).when(~by_script & enough & whole, 1).when(by_script & whole, 2)
    near = F.when(enough & ~whole, 2 * away + F.when(by_script, 1000).otherwise(0)
                  + (F.col("of_class") > F.col("size_class")).cast("int")).when(by_script & whole, 2000)
    pick = lambda v, order: F.min_by(v, order).alias(v)
    return (good.select(*cell).distinct().withColumn("group", F.explode(names)).join(groups, "group")
            .withColumns({"fit": fit, "near": near, "spread": F.when(fit == 2, 2).otherwise(1),
                          "usual_entropy": F.when(near != 0, F.col("usual_entropy"))})
            .groupBy(*cell).agg(pick("usual_chars_per_token", "fit"), pick("usual_byte_share", "fit"), pick("spread", "fit"),
                                pick("usual_evenness", "near"), pick("usual_entropy", "near")))


def judge_texts(measured: DataFrame) -> DataFrame:
    """Add base_failed and kept to measured texts.

    A text fails the base rules with fewer than ``MIN_WORDS`` words, or with over
    ``MAX_REPEATED_PERCENT`` percent of its words in repeated windows. It is kept if it
    passes them and its characters per token, byte share and token evenness lie within the
    bands of its language, or of its script where the language is unknown. Evenness falls
    with the length of a text, so texts are compared with those of about their length; where these
    are few, with a wider group. Copies of a text count once in the medians; all other texts that
    pass the base rules count.
    """
    judged = measured.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "language": F.coalesce("lang", "script"),
        "size_class": F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))),
    })
    values = ["chars_per_token", "byte_share", "evenness"]
    group = ["language", "script", "size_class"]
    usual = _usual_measures(judged.filter(~F.col("base_failed")).select(*group, "n_tokens", *values).distinct())
    # With length evenness falls and entropy rises, so another class bounds evenness by the lesser of the two.
    evenness = F.least("usual_evenness", F.col("usual_entropy") / F.log2(F.greatest("n_tokens", F.lit(2))))
    within = (F.col("chars_per_token").between(F.pow(F.lit(MIN_LENGTH_RATIO), "spread") * F.col("usual_chars_per_token"),
                                               F.pow(F.lit(MAX_LENGTH_RATIO), "spread") * F.col("usual_chars_per_token"))
              & (F.col("byte_share") <= F.col("usual_byte_share") + F.col("spread") * MAX_EXTRA_BYTE_SHARE)
              & (F.col("evenness") >= MIN_EVENNESS_RATIO * evenness))
    # One row for each language, script and power of two of tokens: small for any number of texts.
    return (judged.join(F.broadcast(usual), group, "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False)))
            .drop("size_class", "spread", "usual_entropy", *(f"usual_{v}" for v in values)))


def keep_good_texts(docs: DataFrame, vocabulary: str, lang: str | None = "lang") -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with all their columns.

    Null and empty texts have no words and go. Repeated rows are judged alike and each
    stays or goes. An empty table stays empty. Columns of any name pass through.
    """
    measured = write_once(measure_texts(docs, docs.columns, vocabulary, lang), "measured")
    return judge_texts(measured).filter("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document of a folder."""
    docs = read_table(spark, folder, "documents")
    measured = write_once(measure_texts(docs, ["doc_id"], tokenizer_path("piece_bpe_32k.model")), "measured")
    return judge_texts(measured).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "language", "chars_per_token", "byte_share", "evenness")
