"""Documents grouped by shared word pairs, against a comparison of every two texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tests.llm.conftest import prose
from tests.llm.test_duplicates import smallest_reachable
from wardline.llm import similar_sets
from wardline.llm.similar_sets import least_agreement, may_be_similar, shingles, signature, similar_documents
from wardline.session import checkpoint_root


def word_pairs(text: str | None) -> set:
    words = (text or "").lower().encode().split()
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def expected(rows, percent):
    sets = [word_pairs(t) for _, t in rows]

    def linked(a, b):
        x, y = sets[a], sets[b]
        return bool(x and y) and 100 * len(x & y) >= percent * len(x | y)

    label = smallest_reachable(range(len(rows)), linked)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        ids.setdefault(label[i], []).extend([] if doc_id is None else [doc_id])
    out = []
    for i, (doc_id, _) in enumerate(rows):
        component = min(ids[label[i]], default=None) if sets[i] else doc_id
        out.append((doc_id, len(sets[i]), component, doc_id == component))
    return sorted(out, key=str)


def drifting(seed: int, copies: int, changed: int) -> list[str]:
    """Copies of a text that drift away from it, so that the last resemble only those before them."""
    rng = random.Random(seed)
    words, out = [f"{w}{rng.randint(0, 300)}" for w in prose(seed, 150).split()], []
    for _ in range(copies):
        for _ in range(changed):
            words[rng.randrange(len(words))] = f"new{rng.randint(0, 10**6)}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("crowd", [2048, 4])
def test_groups_equal_brute_force(spark, docs, rows, crowd):
    texts = [t for seed in range(4) for t in drifting(seed, 12, 1 + 2 * seed)] + ["a", "a a", "A", "b c", "c b", "b\tc", "a b c d e f", "a b c d e f g"]
    rng = random.Random(5)
    more = [(1000 - i, t, None, None, None, None) for i, t in enumerate(texts + rng.sample(texts, 10))]
    got = similar_documents(docs.union(spark.createDataFrame(more, docs.schema)).repartition(4), crowd=crowd)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected([r[:2] for r in [*rows, *more]], 80)


def test_many_failing_links_take_few_rounds(spark, monkeypatch):
    words, rounds = [f"w{i}" for i in range(300)], []

    def refuse(pairs, *_):
        rounds.append([tuple(sorted(p)) for p in pairs.select("a", "b").collect()])
        return pairs.select("a", "b").filter("false")

    monkeypatch.setattr(similar_sets, "_confirm", refuse)
    texts = [(i, " ".join([*words[:9 * i], f"new{i}", *words[9 * i:]])) for i in range(20)]
    got = similar_documents(spark.createDataFrame(texts, "doc_id long, text string"))
    assert got.filter("kept").count() == 20
    tried = [p for pairs in rounds for p in pairs]
    assert len(set(tried)) == 190 and len(rounds) <= 5


def test_texts_without_a_match_take_little_disk(spark):
    def kept() -> int:
        root = checkpoint_root(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(root) for f in files)

    before, texts = kept(), [(i, " ".join(f"{w}{i}" for w in "abcdefgh")) for i in range(4000)]
    got = similar_documents(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1))
    assert got.filter("kept").count() == 4000
    assert kept() - before < 4000 * 500


def test_batches_keep_similar_pairs_and_drop_others():
    rng = np.random.default_rng(3)
    kept = {}
    for share in (0.8, 0.4):
        one, other = [], []
        for _ in range(300):
            values = rng.integers(0, 1 << 63, 900, np.uint64)
            common = round(900 * 2 * share / (1 + share))  # of 900 values on each side
            one.append(signature(values))
            other.append(signature(np.concatenate([values[:common], rng.integers(0, 1 << 63, 900 - common, np.uint64)])))
        each = np.arange(300)
        kept[share] = len(may_be_similar(np.array(one), np.array(other), each, each, 80)[0])
    assert kept[0.8] == 300 and kept[0.4] == 0
    assert 0 < least_agreement(30) < least_agreement(150) < 120


def test_shingles_are_counted_once():
    words = np.array([5, 9, 5, 9, 5], np.uint64)
    assert len(shingles(words)) == 2 and len(shingles(words[:1])) == 1 and len(shingles(words[:0])) == 0


def test_no_documents(no_docs):
    assert similar_documents(no_docs).count() == 0
