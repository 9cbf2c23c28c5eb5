"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wardline.llm.spelling_variants import near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, least_letters, least_count, ratio):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in runs.items() if len(w) >= least_letters and c >= least_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if n[b] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


@pytest.fixture(scope="module")
def misspelt() -> list[str]:
    rng = random.Random(4)
    out = []
    for word, times in [("committee", 400), ("committée", 30), ("aaaaaaaa", 60), ("separate", 50), ("x" * 3000, 30), ("Árbol" * 2, 20)]:
        for _ in range(times):
            letters = list(word)
            for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
                at = rng.randrange(len(letters))
                letters[at:at + 1] = rng.choice(["", letters[at] + "e", "e", "é", letters[at]])
            out.append("".join(letters))
    rng.shuffle(out)
    return [" ".join(out[i:i + 9]) + rng.choice([".", "\n", "œ3", "×"]) for i in range(0, len(out), 9)]


@pytest.mark.parametrize("letters,count,ratio,group", [(7, 2, 10, 50_000), (7, 2, 3, 4), (4, 1, 2, 30), (1, 1, 2, 50_000)])
def test_variants_equal_brute_force(spark, docs, rows, misspelt, letters, count, ratio, group):
    more = spark.createDataFrame([(900 + i, t, None, None, None, None) for i, t in enumerate(misspelt)], docs.schema)
    got = spelling_variants(docs.union(more).repartition(5), letters, count, ratio, group)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected([r[1] for r in rows] + misspelt, letters, count, ratio)


def test_words_with_equal_letter_counts(spark):
    # Anagrams share every level of the trie and fill one leaf.
    rng = random.Random(6)
    words = sorted({"".join(rng.sample("abcabdca", 8)) for _ in range(400)} | {"abcabdc", "abcabdcaa"})
    table = spark.createDataFrame([(w, 2 + i % 5) for i, w in enumerate(words)], "word string, n long")
    got = {r["word"]: r["n_near"] for r in near_words(table, group_words=50).collect()}
    assert got == {w: k for w in words if (k := sum(one_edit(w, v) for v in words))}


def test_a_table_without_words(spark, no_docs):
    assert spelling_variants(no_docs).count() == 0
    assert spelling_variants(spark.createDataFrame([(1, None), (2, ""), (3, "12 — привет")], "doc_id long, text string")).count() == 0
