"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from glob import glob

import pyarrow.parquet as pq
import pytest

import wardline.llm.lexical_search as lexical_search
from tests.llm.conftest import prose
from wardline.session import checkpoint_root


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, queries, best):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    documents = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for item_id, text in queries:
        asked.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, words in asked.items():
        scored = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in words if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(scored)[:best])]
    return sorted(out, key=str)


@pytest.mark.parametrize("best,segment,block", [(10, 8 << 20, 500_000), (3, 3000, 20), (1, 1, 500_000)])
def test_ranking_equals_scoring_everything(spark, docs, rows, monkeypatch, best, segment, block):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", segment)
    rng = random.Random(best)
    more = [(100 + i, prose(40 + i, rng.randint(1, 80)) + f" rare{i % 7} Émile", None, None, None, None) for i in range(60)]
    asked = [(f"q{i}", prose(300 + i, rng.randint(1, 25)) + f" RARE{i}") for i in range(12)]
    asked += [asked[0], ("q1", "another text"), (None, "river stone"), ("none", None), ("blank", " .!"), ("unknown", "zzz")]
    table = docs.union(spark.createDataFrame(more, docs.schema)).repartition(3)
    got = lexical_search.best_documents(table, spark.createDataFrame(asked, "item_id string, text string"), best, block)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected([r[:2] for r in [*rows, *more]], asked, best)


def test_empty_tables(spark, docs, no_docs):
    queries = spark.createDataFrame([("q", "river")], "item_id string, text string")
    assert lexical_search.best_documents(no_docs, queries).count() == 0
    assert lexical_search.best_documents(docs, queries.limit(0)).count() == 0


def test_a_reader_holds_one_segment_at_a_time(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 100)
    pattern = os.path.join(checkpoint_root(spark).removeprefix("file:"), "index-*")
    before = set(glob(pattern))
    queries = spark.createDataFrame([("q", "river")], "item_id string, text string")
    lexical_search.best_documents(docs.coalesce(1), queries).count()
    (index,) = set(glob(pattern)) - before
    files = [pq.ParquetFile(f).metadata for f in glob(os.path.join(index, "*.parquet"))]
    assert max(m.num_rows for m in files) > 1
    assert all(m.row_group(i).num_rows == 1 for m in files for i in range(m.num_row_groups))
