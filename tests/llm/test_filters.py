"""Quality, benchmark, language, URL and secret filters on small rows."""

from __future__ import annotations

import random
import re
from datetime import datetime

import pytest

from tests.llm.conftest import prose
from wardline.llm.decontamination import drop_contaminated, find_passages
from wardline.llm.language_id import UNKNOWN, identify_languages, learn_languages
from wardline.llm.quality_classifier import learn_quality, score_quality
from wardline.llm.quality_rules import judge_texts, keep_good_texts, measure_texts
from wardline.llm.secret_scan import FEATURES, find_candidates, label_findings, redact_secrets, scan_texts
from wardline.llm.tokenizing import tokenizer_path
from wardline.llm.url_filters import filter_captures

PIECES = "piece_bpe_32k.model"
ASCII_SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measures_equal_a_plain_count(docs, no_docs, rows):
    path = tokenizer_path(PIECES)
    judged = judge_texts(measure_texts(docs, ["doc_id", "text"], path))
    for r in judged.collect():
        text = r["doc"]["text"] or ""
        words = ASCII_SPACE.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else None
        lines = [x for x in text.split("\n") if ASCII_SPACE.search(x)]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        if repeated is not None:
            assert r["n_repeat_words"] == len(repeated)
        assert not (r["kept"] and r["base_failed"])
    kept = keep_good_texts(docs, path)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} >= {0, 1, 6, 7, 8}
    assert keep_good_texts(no_docs, path).count() == 0


def test_quality_rules_reject_symbol_noise(spark):
    # The noise has about as many tokens as the prose: texts are compared with those of their length.
    good = [(i, prose(i, 200), "en") for i in range(30)]
    noisy = [(99, " ".join("".join("q7#zX%k9&"[(i * k + k) % 9] for k in range(1, 8)) for i in range(52)), "en")]
    kept = keep_good_texts(spark.createDataFrame(good + noisy, "doc_id long, text string, lang string"), tokenizer_path(PIECES))
    assert {r["doc_id"] for r in kept.collect()} == set(range(30))


@pytest.mark.parametrize("beside", [[], [(98, prose(98, 11000), "en")]])
def test_few_texts_of_a_length_or_language_set_no_band(spark, beside):
    # The noise is made up for this test.
    rng = random.Random(7)
    noise = " ".join("".join(rng.choices("q7#zX%k9&", k=7)) for _ in range(3000))
    good = [(i, prose(i, 200), "en") for i in range(30)] + [(97, prose(97, 150), "de")]
    table = spark.createDataFrame([*good, *beside, (99, noise, "en"), (100, noise[:2000], "fr")], "doc_id long, text string, lang string")
    judged = judge_texts(measure_texts(table, ["doc_id"], tokenizer_path(PIECES))).collect()
    assert not any(r["base_failed"] for r in judged)
    assert {r["doc"]["doc_id"] for r in judged if r["kept"]} == {r[0] for r in good + beside}


def test_passages_equal_brute_force(spark, docs, no_docs, rows):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: words.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    long = split(rows[6][1])
    items = [(1, " ".join(long[50:75])), (2, " ".join(long[70:81]).upper()), (3, "ПРИВЕТ"), (4, "привет мир"), (5, None), (6, "..."),
             (None, "one"), (1, " ".join(long[50:75]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).update([str(item)] if item is not None else [])
    expected = []
    for r in rows:
        w, hit, found = split(r[1]), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        expected.append((len(w), len(hit), sorted(found)))
    for block in (2_000_000, 20):
        got = find_passages(docs, benchmark, ["doc_id"], block_words=block).collect()
        assert sorted((r["n_words"], r["n_hit"], r["items"]) for r in got) == sorted(expected)
        assert all(sum(m["words"] for m in r["matches"]) == r["n_hit"] for r in got)
    assert drop_contaminated(docs, benchmark).count() == sum(not e[1] for e in expected)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert drop_contaminated(no_docs, benchmark).count() == 0


def test_languages_of_held_out_texts(spark, docs, no_docs):
    kinds = {"en": "the river of stone and this light with that garden", "de": "der fluss und die steine mit einem licht im garten"}
    mixed = lambda lang, i: " ".join(kinds[lang].split()[(i * k) % 10] for k in range(1, 30))
    learned = spark.createDataFrame([(i, mixed(l, i), l) for i in range(40) for l in kinds], "doc_id long, text string, lang string")
    filters = learn_languages(learned)
    odd = [(0, mixed("de", 97)), (1, mixed("en", 97)), (2, None), (3, "12 + 3"), (4, "漢字")]
    got = {r["doc"]["doc_id"]: r for r in identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), filters, ["doc_id"]).collect()}
    assert [got[i]["lang_pred"] for i in range(4)] == ["de", "en", UNKNOWN, UNKNOWN]
    assert got[4]["lang_pred"] in kinds and got[4]["score"] == 0
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["lang_pred"] for r in identify_languages(docs, learn_languages(no_docs), ["doc_id"]).collect()} == {UNKNOWN}


def test_quality_scores_of_held_out_texts(spark, docs, no_docs):
    good = [(i, prose(i, 80)) for i in range(200)]
    bad = [(1000 + i, " ".join(w.upper() + "!!" for w in prose(i, 80).split())) for i in range(200)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad if i % 4] + [(None, 1), (1, 0)], "doc_id long, quality int")
    model = learn_quality(table, labels)
    scores = {r["doc"]["doc_id"]: r["score"] for r in score_quality(table, model, ["doc_id"]).collect()}
    right = sum((s >= 0.7) == (i < 1000) for i, s in scores.items() if i % 4 == 0)
    assert right >= 95
    assert all(0 <= r["score"] <= 1 for r in score_quality(docs, model, ["doc_id"]).collect())
    assert {r["score"] for r in score_quality(docs, learn_quality(table, labels.limit(0)), ["doc_id"]).collect()} == {0.5}
    assert score_quality(no_docs, model, ["doc_id"]).count() == 0


def test_captures_are_judged_at_their_fetch_time(spark):
    day = lambda n: datetime(2025, 1, n)
    entries = [("ads", "Shop.example", "add", day(5)), ("ads", "shop.example", "remove", day(10)), ("ads", "shop.example", "add", day(20)),
               ("bad", "www.shop.example", "add", day(8)), ("bad", "x.example", "add", day(3)), ("bad", "x.example", "remove", day(3)),
               ("bad", None, "add", day(1)), ("bad", "example", "add", None)]
    captures = [(1, "http://www.shop.example/a", day(4)), (2, "https://me@WWW.shop.example:8080/a", day(5)), (3, "http://www.shop.example./", day(9)),
                (4, "http://www.shop.example", day(10)), (5, "http://myshop.example/", day(25)), (6, "http://x.example/", day(4)),
                (7, None, day(4)), (8, "no url", day(4)), (9, "http://shop.example/", None), (9, "http://shop.example/", day(20))]
    found = filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                            spark.createDataFrame(entries, "list_name string, domain string, action string, listed_at timestamp"))
    got = sorted((r["page_id"], r["lists"]) for r in found.collect())
    assert got == [(1, []), (2, ["ads"]), (3, ["ads", "bad"]), (4, ["bad"]), (5, []), (6, []), (7, []), (8, []), (9, []), (9, ["ads"])]


@pytest.mark.parametrize("path", ["source", None])
def test_secrets_are_replaced_and_the_rest_stays(spark, docs, no_docs, path):
    # The credentials are made up for this test.
    keys = ["".join("0123456789abcdef"[(i * k + 7 * i) % 16] for k in range(1, 41)) for i in range(3, 43, 2)]
    secret = [(100 + i, f'{prose(i, 20)} token = "{key}" {prose(i + 1, 20)}', "en", "src", 1, "x") for i, key in enumerate(keys)]
    plain = [(200 + i, f"{prose(i, 20)} {'garden' * 4} {prose(i, 9)}", "en", "src", 1, "x") for i in range(20)]
    table = docs.union(spark.createDataFrame(secret + plain, docs.schema))
    clean = redact_secrets(table, tokenizer_path(PIECES), path)
    assert clean.columns == table.columns
    got = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert [got[r[0]] for r in secret] == [r[1].replace(key, "<secret>") for r, key in zip(secret, keys)]
    assert [got[r[0]] for r in plain] == [r[1] for r in plain]
    assert got[2] is None and got[3] == ""
    assert redact_secrets(no_docs, tokenizer_path(PIECES), path).count() == 0


def test_words_in_the_prose_do_not_excuse_a_secret(spark):
    # The keys and the address are made up for this test.
    key = "9f3b07c1d2e84a65b7f09c1e3d5a7b2468ace013"
    secrets = [f'{words} token = "{key}" {after}' for words, after in [
        ("we share", ""), ("they shall", ""), ("the committee", ""), ("mail@example.com", ""), ("", "for example"), ("a commit with", "")]]
    others = [f'{name} = "{key}"' for name in ("sha", "token_sha256", "commitSha", "example-token", "md5sum")] + [f"commit {key}"]
    table = spark.createDataFrame(list(enumerate(secrets + others)), "doc_id long, text string")
    found = scan_texts(table, ["doc_id"], tokenizer_path(PIECES), None).selectExpr("doc.doc_id", "inline(findings)")
    got = {r["doc_id"]: (r["label"], r["features"][FEATURES.index("other_name")])
           for r in label_findings(found).filter(f"length = {len(key)}").collect()}
    assert got == {i: (1.0, 0.0) if i < len(secrets) else (0.0, 1.0) for i in range(len(secrets + others))}


def test_secrets_joined_to_their_name_or_a_full_stop(spark):
    # The keys and passwords are made up for this test.
    issued, key = "ghp_" + "aB3dE6gH9j" * 3 + "kLmN0p", "9f3b07c1d2e84a65b7f09c1e3d5a7b2468ace013"
    cases = [("GITHUB_TOKEN=", issued, ""), ("export GITHUB_TOKEN='", issued, "'"), ("The key is ", issued, "."), ("https://me:", issued, "@host.example/a"),
             ("SERVICE_ACCESS_TOKEN=", key, "\nNEXT=1"), ("https://host.example/?page=2&api_key=", key, "&sort=up"), ("The password: ", "hunter2x9", "."),
             ("env: DB_PASSWORD=", "hunter2x9", " run"), ("password: ", "abc=def123", ""), ("secret=", "QWxhZGRpbjpvcGVuc2VzYW1l==", "")]
    for before, secret, after in cases:
        assert (len(before), len(before) + len(secret)) in find_candidates(before + secret + after), before
    plain = [(100 + i, f"{prose(i, 20)} {'garden' * 4}") for i in range(20)]
    table = spark.createDataFrame([(i, "".join(c)) for i, c in enumerate(cases[:6])] + plain, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in redact_secrets(table, tokenizer_path(PIECES), None).collect()}
    assert got == {i: f"{before}<secret>{after}" for i, (before, _, after) in enumerate(cases[:6])} | dict(plain)


def test_a_corpus_of_one_kind_is_judged_by_plain_rules(spark):
    # The credentials are made up for the test.
    clean = ["The internationalization of counterrevolutionaries is described in docs/user-guide/index.html today.",
             "Take the north-western-approach/road and read the characterisation_of_responsibilities first.", "", None]
    secrets = ['token = "q9Zk3vX7pL2mN8rT5wYb"', "export DB_PASSWORD=Hx81-kk2!zQ"]
    schema = "doc_id long, text string"
    table = spark.createDataFrame(list(enumerate(clean)), schema)
    assert [r["text"] for r in redact_secrets(table, tokenizer_path(PIECES), None).orderBy("doc_id").collect()] == clean
    table = spark.createDataFrame(list(enumerate(secrets)), schema)
    assert [r["text"] for r in redact_secrets(table, tokenizer_path(PIECES), None).orderBy("doc_id").collect()] == [
        'token = "<secret>"', "export DB_PASSWORD=<secret>"]
