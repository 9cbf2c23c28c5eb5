"""Token ids of whole texts, with every distinct word tokenized once per task.

The tokenizers used here never let a token cross white space, so the ids of a text
are the ids of its words one after another. Texts repeat words far more often than
they bring new ones, which makes looking a word up much cheaper than tokenizing it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from itertools import chain, islice

import numpy as np

from wardline.llm.common import spread

# Words kept by one task before its word table starts afresh.
MAX_WORDS = 600_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Numbered(dict):
    """A dictionary that numbers unknown keys in order of appearance."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class WordTable:
    """Numbers words and keeps the token ids of each.

    ``encode`` maps a list of words to their lists of token ids. ``renew`` is called
    between texts; it empties a table that has grown past ``max_words``, so memory
    stays bounded whatever the texts hold, and word numbers hold until then.
    """

    def __init__(self, encode: Callable[[list], Iterable[list[int]]], max_words: int = MAX_WORDS):
        self._encode, self._max_words = encode, max_words
        self._clear()

    def _clear(self) -> None:
        self._numbers = _Numbered()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 14, np.int64)
        self.lengths = np.zeros(1 << 14, np.int64)
        self._used = 0

    def renew(self) -> bool:
        """Empty the table if it is full; True if so."""
        if len(self._numbers) <= self._max_words:
            return False
        self._clear()
        return True

    def __len__(self) -> int:
        return len(self._numbers)

    def numbers(self, words: list) -> np.ndarray:
        """The number of each word; new words are tokenized."""
        known = len(self._numbers)
        out = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        if new := len(self._numbers) - known:
            self._add(known, list(islice(reversed(self._numbers), new))[::-1])
        return out

    def _add(self, known: int, words: list) -> None:
        ids = list(self._encode(words))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        total = int(lengths.sum())
        while self._used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while known + len(ids) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        self.ids[self._used:self._used + total] = np.fromiter(chain.from_iterable(ids), np.uint32, total)
        self.lengths[known:known + len(ids)] = lengths
        self.starts[known:known + len(ids)] = self._used + np.cumsum(lengths) - lengths
        self._used += total

    def token_ids(self, numbers: np.ndarray) -> np.ndarray:
        """The token ids of a sequence of numbered words."""
        word, position = spread(self.lengths[numbers])
        return self.ids[self.starts[numbers][word] + position]


# A lower-case Latin word and the ASCII punctuation after it, unless that could start a contraction.
_PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def word_bpe_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """An encoder for a lower-casing ``tokenizers`` file, without the tokens it adds around a text.

    A lower-case Latin word, with or without punctuation after it, needs none of the
    tokenizer's normalisation and is at most two of its pre-tokens. Such words go straight
    to the merge model, which gives the same ids several times faster; all others take
    the whole tokenizer.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    merge = tokenizer.model.tokenize
    tails: dict[str, list[int]] = {"": []}

    def whole(words: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(words: list[str]) -> list[list[int]]:
        out: list = [None] * len(words)
        other = []
        for i, word in enumerate(words):
            plain = _PLAIN_WORD.fullmatch(word)
            if not plain or len(plain[2]) > 3 or "<|" in word:
                other.append(i)
                continue
            letters, tail = plain.groups()
            if tail not in tails:
                tails[tail] = whole([tail])[0]
            out[i] = [t.id for t in merge(letters.encode().decode("latin-1").translate(_BYTE_LETTERS))] + tails[tail]
        for i, ids in zip(other, whole([words[i] for i in other])):
            out[i] = ids
        return out

    return encode


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


def lower_case_words(text: str) -> list[str]:
    """Pieces of a text between spaces and line feeds, ready for a lower-casing tokenizer.

    Empty pieces may occur. Lower-casing first makes words repeat more often. It is left
    to the tokenizer where it could change the ids: for a special token's text, and for
    the Greek letter whose lower case depends on its place in the word.
    """
    if "<|" not in text and "Σ" not in text:
        text = text.lower()
    return text.replace("\n", " ").split(" ")
