"""Finding credentials in texts, with a random forest that weeds out false positives.

Wide patterns find every string that could be a credential. Most are long words, digests or
identifiers, so each candidate is described by its length, its changes between character
kinds, how much of it a dictionary covers, where it comes from and the words before it. A
random forest trained on labelled findings decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.common import read_table, text_slices, texts_as_str, write_once
from wardline.llm.tokenizing import tokenizer_path

MIN_LENGTH = 16
# Labelled findings of each class that the forest is trained on, at most.
SAMPLE_PER_CLASS = 5000
TREES = 20
DEPTH = 6
THRESHOLD = 0.5
SEED = 42

# Names that a credential is assigned to, and words that tell of something else.
SECRET_NAMES = re.compile(r"token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth(?!ors?(?![a-z])|orit)",
                          re.I)
_DIGESTS = r"(?:sha\d*|md5)(?:sum)?|commits?|digests?|checksums?|uuids?|hash(?:es)?"
OTHER_NAMES = re.compile(rf"(?<![^\W_])(?:examples?|samples?|dummy|placeholders?|{_DIGESTS})(?![^\W_])", re.I)
TEST_PATHS = re.compile(r"test|example|sample|fixture|mock|docs?\b", re.I)
# Formats that their issuers fix.
ISSUED = re.compile(r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsur]_[0-9A-Za-z]{36}|xox[abpr]-[0-9A-Za-z-]{10,}"
                    r"|[sr]k_live_[0-9A-Za-z]{16,}|eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+|AIza[\w-]{35})(?![A-Za-z0-9])")

# An equals sign ends a string, unless it pads the end of one in base 64.
_LONG = re.compile(r"""(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{%d,}(?:={1,2}(?![A-Za-z0-9+/_.=-]|["']\w))?""" % MIN_LENGTH)
MIN_ASSIGNED = 6
# What starts a value. One that is itself "token=..." starts after its own name.
_ASSIGNS = re.compile(rf"""[:=]\s{{0,3}}["']?(?=[^\s"',;]{{{MIN_ASSIGNED}}})"""
                      rf"""(?![\w-]{{0,40}}(?i:{SECRET_NAMES.pattern})[\w-]{{0,40}}=["']?[^\s"',;&=]{{{MIN_ASSIGNED}}})""")
# A value ends where the next parameter of a URL starts.
_VALUE = re.compile(r"""(?:[^\s"',;&]|&(?![\w.%-]{1,40}=))+""")
# Other settings before a value, as in "token=...&page=": their names say nothing about it.
_SETTING = re.compile(r"[\w-]+=[^\s&;]+(?:[&;\n]|\s(?=[\w-]+=))")
_NAME_BEFORE = re.compile(r"""([\w-]+)["']?\s{0,3}$""")
# A digest is also named without an assignment, as in "commit 1f0c...".
_DIGEST_BEFORE = re.compile(rf"(?<![^\W_])(?:{_DIGESTS})\s{{1,3}}$", re.I)
_HUMP = re.compile(r"(?<=[a-z\d])(?=[A-Z])")

FEATURES = ["length", "kinds", "transitions", "digit_share", "upper_share", "dictionary_share", "distinct_share",
            "secret_name", "other_name", "assigned", "test_path"]
_FINDING = "start: long, length: long, issued: boolean, features: array<double>"


def dictionary_of(path: str, min_letters: int = 3) -> frozenset[str]:
    """Lower-case word parts of at least ``min_letters`` letters in a SentencePiece vocabulary."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=path)
    words = (pieces.id_to_piece(i).strip("▁").lower() for i in range(pieces.vocab_size()))
    return frozenset(w for w in words if len(w) >= min_letters and w.isalpha())


def covered_share(text: str, dictionary: frozenset[str], longest: int = 12) -> float:
    """The share of characters that dictionary words cover, taking the longest word at each place."""
    text, at, covered = text.lower(), 0, 0
    while at < len(text):
        size = next((n for n in range(min(longest, len(text) - at), 2, -1) if text[at:at + n] in dictionary), 0)
        covered += size
        at += size or 1
    return covered / max(1, len(text))


def _kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.isupper() else 2 if char.isalpha() else 3


def is_other(before: str, name: str | None) -> bool:
    """Whether a candidate is called an example or a digest: by the name it is assigned to, not by the prose around it."""
    return bool(_DIGEST_BEFORE.search(before) if name is None else OTHER_NAMES.search(_HUMP.sub("_", name)))


def describe(candidate: str, before: str, path: str, dictionary: frozenset[str]) -> list[float]:
    """The features of a candidate, in the order of ``FEATURES``."""
    kinds = [_kind(c) for c in candidate]
    size = max(1, len(candidate))
    name = _NAME_BEFORE.search(before.rstrip("\"' ").rstrip(":=").rstrip()) if re.search(r"[:=]\W{0,4}$", before) else None
    return [float(len(candidate)), float(len(set(kinds))), sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
            kinds.count(0) / size, kinds.count(1) / size, covered_share(candidate, dictionary), len(set(candidate)) / size,
            float(names_secret(before)), float(is_other(before, name and name[1])),
            float(name is not None), float(bool(TEST_PATHS.search(path)))]


def names_secret(before: str) -> bool:
    """Whether the words before a string name a credential."""
    return bool(SECRET_NAMES.search(before) and SECRET_NAMES.search(_SETTING.sub("", before)))


def _without_stop(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without the full stops that end a sentence."""
    if text[end - 1] == "." and (end == len(text) or text[end].isspace()):
        end = start + len(text[start:end].rstrip("."))
    return start, end


def _assigned(text: str) -> list[tuple[int, int]]:
    """The values that are assigned to a credential's name."""
    out: list[tuple[int, int]] = []
    for m in _ASSIGNS.finditer(text) if "=" in text or ":" in text else ():
        if (not out or m.start() >= out[-1][1]) and names_secret(text[max(0, m.start() - 24):m.start()]):
            if value := _VALUE.match(text, m.end()):
                out.append(_without_stop(text, *value.span()))
    return out


def _add(taken: list[tuple[int, int]], spans: list[tuple[int, int]], least: int) -> list[tuple[int, int]]:
    """``taken`` and the parts of ``spans`` outside it that have ``least`` characters. Both are in order."""
    out, at = list(taken), 0
    for start, end in spans:
        while at < len(taken) and taken[at][0] < end:
            if taken[at][0] - start >= least:
                out.append((start, taken[at][0]))
            start = max(start, taken[at][1])
            if taken[at][1] > end:
                break
            at += 1
        if end - start >= least:
            out.append((start, end))
    return sorted(out)


def find_candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every string that could be a credential; none overlaps another.

    A string in an issuer's format is a candidate of its own, whatever it is joined to, and so
    is a value assigned to a credential's name. What is left of a long string around them stays one too.
    """
    long = [_without_stop(text, *m.span()) for m in _LONG.finditer(text)]
    issued = [m.span() for start, end in long for m in ISSUED.finditer(text, start, end)]
    return _add(_add(issued, _assigned(text), MIN_ASSIGNED), long, MIN_LENGTH)


def scan_texts(docs: DataFrame, keep: list[str], vocabulary: str, path: str | None = "source") -> DataFrame:
    """The columns ``keep`` of ``docs``, as a struct ``doc``, and the candidates of each whole text.

    ``path`` names the column that says where a text comes from, if there is one.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = dictionary_of(vocabulary)
        for batch in text_slices(batches):
            rows = []
            for text, place in zip(texts_as_str(batch.column("text")), texts_as_str(batch.column("path"))):
                rows.append([{"start": a, "length": b - a, "issued": bool(ISSUED.fullmatch(text[a:b])),
                              "features": describe(text[a:b], text[max(0, a - 40):a], place, dictionary)}
                             for a, b in find_candidates(text)])
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(rows, found)], ["doc", "findings"])

    found = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("issued", pa.bool_()),
                                ("features", pa.list_(pa.float64()))]))
    frame = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), F.col("text").cast("string").alias("text"),
                        (F.col(path) if path else F.lit("")).cast("string").alias("path"))
    return frame.mapInArrow(scan, f"doc {frame.schema['doc'].dataType.simpleString()}, findings array<struct<{_FINDING}>>")


def label_findings(findings: DataFrame) -> DataFrame:
    """Label the findings whose nature is plain: ``label`` 1 or 0, else null.

    An issuer's format, or mixed characters assigned to a credential's name, is a secret. Something
    called an example or a digest, and strings that are mostly words, are not. Reviewed
    findings can be given to ``train_filter`` instead.
    """
    feature = {name: F.col("features")[i] for i, name in enumerate(FEATURES)}
    mixed = (feature["kinds"] > 1) & (feature["dictionary_share"] < 0.5) & (feature["other_name"] == 0)
    return findings.withColumn("label", F.when(
        F.col("issued") | (mixed & (feature["secret_name"] == 1) & (feature["assigned"] == 1)), 1.0).when(
        (feature["other_name"] == 1) | (feature["kinds"] == 1) | (feature["dictionary_share"] > 0.6), 0.0))


def train_filter(labelled: DataFrame, sample: int = SAMPLE_PER_CLASS) -> Model | None:
    """Train the forest on findings with features and a label; None if a class has no finding.

    At most ``sample`` findings of each label are used, chosen by a hash.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("features", "start"), "start")
    rows = write_once(labelled.filter("label is not null").select("features", "start", "label")
                      .withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= sample)
                      .select(array_to_vector("features").alias("features"), "label", "nth")
                      .repartition(1).sortWithinPartitions("label", "nth"), "labelled")
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(rows)


def judge_findings(findings: DataFrame, forest: Model | None) -> DataFrame:
    """Add ``score`` and ``is_secret``.

    A string in an issuer's format is a secret whatever the forest says. Where no forest could be trained, since
    the findings are all of one kind, only those that ``label_findings`` plainly calls secrets count as such.
    """
    if forest is None:
        plain = F.coalesce("label", F.lit(0.0))
        return label_findings(findings).withColumns({"score": plain, "is_secret": plain == 1}).drop("label")
    scored = forest.transform(findings.withColumn("_vector", array_to_vector("features"))
                              .withColumnRenamed("features", "_features").withColumnRenamed("_vector", "features"))
    return (scored.withColumn("score", vector_to_array("probability")[1])
            .withColumn("is_secret", F.col("issued") | (F.col("score") >= THRESHOLD))
            .drop("features", "rawPrediction", "probability", "prediction").withColumnRenamed("_features", "features"))


def redact_secrets(docs: DataFrame, vocabulary: str, path: str | None = "source", mark: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Null and empty texts stay as they are.
    """
    scanned = write_once(scan_texts(docs, docs.columns, vocabulary, path)
                         .withColumn("row", F.monotonically_increasing_id()), "scanned")
    findings = scanned.select("row", F.inline("findings"))
    secrets = (judge_findings(findings, train_filter(label_findings(findings))).filter("is_secret")
               .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "length"))).alias("secrets")))
    # Each secret closes the text before it; what follows the last one is added at the end.
    text = F.col("doc.text")
    pieces = F.aggregate(
        "secrets", F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")),
        lambda so_far, s: F.struct(
            F.concat(so_far.done, F.substring(text, (so_far.at + 1).cast("int"), (s.start - so_far.at).cast("int")),
                     F.lit(mark)).alias("done"), (s.start + s.length).alias("at")),
        lambda so_far: F.concat(so_far.done, F.substring(text, (so_far.at + 1).cast("int"), F.lit(2**31 - 1))))
    clean = F.when(F.col("secrets").isNull(), text).otherwise(pieces)
    return scanned.join(secrets, "row", "left").select(
        *((clean if c.lower() == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential candidate in a folder's documents, with the forest's verdict. The strings stay out."""
    scanned = write_once(scan_texts(read_table(spark, folder, "documents"), ["doc_id"],
                                    tokenizer_path("piece_bpe_32k.model")), "scanned")
    findings = scanned.select("doc.doc_id", F.inline("findings"))
    return judge_findings(findings, train_filter(label_findings(findings))).select(
        "doc_id", "start", "length", "issued", "score", "is_secret")
