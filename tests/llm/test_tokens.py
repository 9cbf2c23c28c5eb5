"""Token counts and packing against direct tokenization."""

from __future__ import annotations

import random
import zlib
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from wardline.llm.packing import _slots, pack_documents, plan_packs
from wardline.llm.token_counts import UnigramTrie, count_tokens
from wardline.llm.tokenizing import WordTable, lower_case_words, tokenizer_path, word_bpe_encoder

VOCABULARY = "word_bpe_49k.json"


def test_word_by_word_ids_equal_whole_text_ids():
    texts = ["Hello, World!! it's 42% <|endoftext|> ΣΑΣ", "ÀÉ á é\tb c", "", "İstanbul ẞ don't (x)...\n\n y", "<|EndOfText|>"]
    path = tokenizer_path(VOCABULARY)
    whole, table = Tokenizer.from_file(path), WordTable(word_bpe_encoder(path), max_words=3)
    for text in texts:
        table.renew()
        assert table.token_ids(table.numbers(lower_case_words(text))).tolist() == \
            whole.encode(text, add_special_tokens=False).ids


def test_packs_hold_every_piece_once():
    rng = random.Random(5)
    histogram = {n: rng.randint(1, 3000) for n in range(1, 101)}
    packs = plan_packs(histogram, 100)
    used = {}
    for count, lengths in packs:
        assert sum(lengths) <= 100
        for n in lengths:
            used[n] = used.get(n, 0) + count
    assert used == histogram
    total = sum(n * k for n, k in histogram.items())
    assert sum(c for c, _ in packs) * 100 < 1.05 * total
    assert len(_slots(packs)) == sum(len(x) for _, x in packs)


def test_packed_pieces_are_whole_and_gapless(docs, no_docs, rows):
    path = tokenizer_path(VOCABULARY)
    packed = pack_documents(docs, path, capacity=256, with_ids=True).toPandas()
    whole = Tokenizer.from_file(path)
    expected = sorted(len(whole.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows)
    assert sorted(packed[packed.start == 0].doc_tokens) == expected
    assert packed.length.sum() == sum(expected)
    for _, sequence in packed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 256
    for ids, crc in zip(packed.ids, packed.ids_crc32):
        assert zlib.crc32(np.asarray(ids, "<u4").tobytes()) == crc
    long = packed[packed.doc_id == 6].sort_values("start")
    assert [i for ids in long.ids for i in ids] == [*whole.encode(rows[6][1], add_special_tokens=False).ids, 2]
    assert pack_documents(no_docs, path).count() == 0


def test_trie_counts_equal_the_best_split_of_each_word():
    rng = random.Random(3)
    scores = {"".join(rng.choices("abc", k=rng.randint(1, 4))): -rng.random() * 9 for _ in range(40)}
    trie = UnigramTrie(scores)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 9))) for _ in range(300)]

    @cache
    def best(word: str) -> tuple[float, int]:
        if not word:
            return 0.0, 0
        size = len(word[-1].encode())
        options = [(best(word[:-1])[0] + size * trie.byte_score, best(word[:-1])[1] - size)]
        options += [(best(word[:i])[0] + scores[word[i:]], best(word[:i])[1] - 1) for i in range(len(word)) if word[i:] in scores]
        return max(options)

    assert trie.counts(words) == {w: -best(w)[1] for w in words}


def test_token_counts_of_odd_rows(docs, no_docs):
    path = tokenizer_path("piece_bpe_32k.model")
    counted = {r["doc"]["doc_id"]: (r["n_words"], r["n_tokens"]) for r in count_tokens(docs, ["doc_id"], path).collect()}
    assert counted[2] == counted[3] == counted[4] == (0, 0)
    assert counted[5] == (1, 1) and counted[0][0] == 120
    assert count_tokens(no_docs, ["doc_id"], path).count() == 0
