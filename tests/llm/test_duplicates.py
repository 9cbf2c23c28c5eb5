"""Near duplicates, repeated passages and components against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.conftest import prose
from wardline.llm.components import connected_components
from wardline.llm.near_duplicates import keep_one_per_group, link_fingerprints, near_duplicate_groups, simhash
from wardline.llm.repeated_passages import LENGTH, remove_repeated


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_components_of_paths_stars_and_rings(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1, 40, 3)] + [(70, 71), (71, 72), (72, 70), (80, 80)]
    rng.shuffle(edges)
    edges = [e if rng.random() < 0.5 else e[::-1] for e in edges]
    pairs = set(edges) | {e[::-1] for e in edges}
    nodes = sorted({n for e in edges for n in e} - {80})
    got = connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()
    assert {r["node"]: r["component"] for r in got} == smallest_reachable(nodes, lambda a, b: (a, b) in pairs)
    assert len(got) == len(nodes)


@pytest.mark.parametrize("crowd,distance", [(2048, 4), (3, 4), (2048, 3), (3, 5)])
def test_links_connect_all_near_fingerprints(spark, crowd, distance):
    rng = random.Random(crowd + distance)
    prints = []
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            prints.append(value)
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                value ^= 1 << bit
    prints = sorted(set(prints))
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    links = {(r["a"], r["b"]) for r in link_fingerprints(spark.createDataFrame(signed, "fp long"), distance, crowd).collect()}
    signed = [s for s, in signed]
    near = {(a, b) for a, x in zip(signed, prints) for b, y in zip(signed, prints) if a != b and (x ^ y).bit_count() <= distance}
    links |= {(b, a) for a, b in links}
    assert smallest_reachable(signed, lambda a, b: (a, b) in links) == smallest_reachable(signed, lambda a, b: (a, b) in near)


def test_fingerprint_follows_its_definition():
    for text in ["", "One", "a B c d e", prose(9, 300)]:
        words = text.lower().split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash(text.encode()) == expected


def test_near_duplicates_of_odd_rows(docs, no_docs, rows):
    found = near_duplicate_groups(docs).toPandas()
    assert len(found) == len(rows)
    group = dict(zip(found.doc_id, found.component_id))
    assert group[1] == group[0] == 0 and group[7] == group[6] == 6 and group[2] == group[3] == group[4] == 2
    assert set(found[found.doc_id == 3].fingerprint) == {"0" * 16}
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and set(found.component_id.dropna()) == {i for i in ids if i is not None}
    assert None in ids
    assert near_duplicate_groups(no_docs).count() == keep_one_per_group(no_docs).count() == 0


def removed(rows):
    """The expected result by comparing every string of ``LENGTH`` bytes with all earlier ones."""
    first, out = {}, []
    places = [(2**63 - 1 if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    for doc, text in places:
        for i in range(len(text) - LENGTH + 1):
            key = text[i:i + LENGTH]
            first[key] = min(first.get(key, (doc, i)), (doc, i))
    for doc, text in places:
        cut = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1):
            if first[text[i:i + LENGTH]] != (doc, i):
                cut[i:i + LENGTH] = b"\1" * LENGTH
        spans = sum(1 for i, c in enumerate(cut) if c and not (i and cut[i - 1]))
        out.append((len(text), sum(cut), spans, hashlib.sha256(bytes(b for b, c in zip(text, cut) if not c)).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("batch,crowd", [(1000, 100_000), (1000, 3), (4, 2)])
def test_repeated_passages_equal_brute_force(spark, docs, rows, batch, crowd):
    shared = [prose(100 + i, 40) for i in range(4)]
    rng = random.Random(8)
    more = [(50 + i, " ".join(x for k in range(4) for x in (prose(1000 + 10 * i + k, rng.randint(0, 25)), rng.choice(shared)[rng.randint(0, 60):])),
             None, None, None, None) for i in range(12)]
    table = docs.union(spark.createDataFrame(more, docs.schema)).repartition(3)
    got = remove_repeated(table, ["doc_id"], batch_documents=batch, with_text=True, crowd=crowd).collect()
    assert sorted((r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got) == removed([*rows, *more])
    assert all(hashlib.sha256(r["kept"]).hexdigest() == r["kept_sha256"] for r in got)


def test_no_passages_in_an_empty_table(no_docs):
    assert remove_repeated(no_docs, ["doc_id"]).count() == 0
