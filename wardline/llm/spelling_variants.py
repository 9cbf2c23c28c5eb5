"""Spelling variants: words that differ in one letter from a far more frequent word.

An edit of one letter leaves the first or the second half of a word as it was, so words are
dealt into groups that share a half. In a task, a group is a trie: its levels are the
number of letters a word has from one group of letters after the other. One edit adds at most one
letter and takes away at most one, so the search for a word goes down the trie with a
surplus of one and a deficit of one to spend. The words in the leaves it reaches are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.common import deal_in_cells, spread, text_slices, texts_as_str, whole_cells, write_once

MIN_LETTERS = 7
MIN_COUNT = 2
# A form is at least this many times as frequent as the words it stands for.
RATIO = 10
# Distinct words that one task counts before it passes them on.
MAX_WORDS = 400_000
# A group of more words than this is dealt to several tasks.
GROUP_WORDS = 50_000
# Letters counted together at each level of the trie; all others are the last level.
LETTER_GROUPS = ("e", "t", "a", "o", "i", "n", "s", "r", "h", "dl", "ucm", "fwyp")
# A trie node with so few words is not divided further.
LEAF_WORDS = 4
STEP = 1 << 19

# Every letter from A to z and from U+00C0 to U+00FF is one byte in Latin-1; the rest becomes a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_LEVEL = np.full(256, len(LETTER_GROUPS), np.int64)
for _i, _group in enumerate(LETTER_GROUPS):
    _LEVEL[list(_group.encode())] = _i


def letter_runs(text: str) -> list[bytes]:
    """The runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) of a text in Latin-1, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split(b" ")


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of all texts with at least ``min_letters`` letters and ``min_count`` occurrences: word and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            long = [(w.decode("latin-1"), n) for w, n in found.items() if len(w) >= min_letters]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()),
                                               pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        for batch in text_slices(batches):
            found.update(letter_runs(" ".join(texts_as_str(batch.column("text")))))
            if len(found) > MAX_WORDS:
                yield rows()
                found.clear()
        yield rows()

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


class Trie:
    """Words of several groups, arranged by their letter counts below one root for each group.

    ``letters`` holds the words end to end, ``sizes`` their lengths and ``group`` their groups,
    in ascending order.
    """

    def __init__(self, letters: np.ndarray, sizes: np.ndarray, group: np.ndarray):
        n, levels = len(sizes), len(LETTER_GROUPS) + 1
        self.letters, self.sizes, self.starts = letters, sizes, np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(n), sizes)
        # Counts are cut at 250, which changes no difference of one into a larger one.
        self.counts = np.minimum(np.bincount(owner * levels + _LEVEL[letters], minlength=n * levels), 250).reshape(n, levels)
        self.order = np.lexsort([*self.counts.T[::-1], group])
        self.roots = np.cumsum(np.diff(group, prepend=group[:1]) != 0)
        node, self.levels = self.roots, []
        for level in range(levels):
            key = node * 256 + self.counts[self.order, level] + 1
            new = np.diff(key, prepend=-1) != 0
            first = np.flatnonzero(new)
            self.levels.append((key[first], first, np.diff(first, append=n)))
            node = np.cumsum(new) - 1

    def near(self) -> Iterator[np.ndarray]:
        """Words of one group that differ by one edit: rows a, b and the place of the first difference.

        Each pair comes in both directions.
        """
        n = len(self.sizes)
        spare = np.ones(n, bool)
        stack = [(0, np.arange(n), self.roots, spare, spare)]
        while stack:
            level, word, node, surplus, deficit = stack.pop()
            if len(word) > STEP:
                half = len(word) // 2
                stack += [(level, *(x[part] for x in (word, node, surplus, deficit))) for part in (slice(half), slice(half, None))]
                continue
            keys, first, size = self.levels[level]
            same = node * 256 + self.counts[word, level] + 1
            wanted = np.concatenate([same, same[surplus] + 1, same[deficit] - 1])
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found = keys[at] == wanted
            word = np.concatenate([word, word[surplus], word[deficit]])[found]
            left = np.concatenate([surplus, np.zeros(surplus.sum(), bool), surplus[deficit]])[found]
            deficit = np.concatenate([deficit, deficit[surplus], np.zeros(deficit.sum(), bool)])[found]
            node, surplus = at[found], left
            leaf = (size[node] <= LEAF_WORDS) | (level + 1 == len(self.levels))
            yield from self._leaves(word[leaf], first[node[leaf]], size[node[leaf]])
            if not leaf.all():
                stack.append((level + 1, word[~leaf], node[~leaf], surplus[~leaf], deficit[~leaf]))

    def _leaves(self, word: np.ndarray, first: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
        """The words at ``size`` places from ``first`` on that are one edit away from ``word``."""
        for part in _parts(size, STEP):
            row, nth = spread(size[part])
            a, b = word[part][row], self.order[first[part][row] + nth]
            close = (np.abs(self.sizes[a] - self.sizes[b]) <= 1) & (a != b)
            a, b = a[close], b[close]
            for some in _parts(self.sizes[a], 8 * STEP):  # a word may be very long
                at = self._edit(a[some], b[some])
                yield np.stack([a[some], b[some], at])[:, at >= 0]

    def _edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Where the one letter lies that was inserted, deleted or replaced; -1 for words that differ by more."""
        swap = self.sizes[a] > self.sizes[b]
        short, long = np.where(swap, b, a), np.where(swap, a, b)
        sizes = self.sizes[short]
        shift = self.sizes[long] - sizes
        row, nth = spread(sizes)
        left, right = self.letters[self.starts[short][row] + nth], self.starts[long][row] + nth
        heads = np.cumsum(sizes) - sizes
        # The first letter that differs counted from the left ends, and the last one counted from the right ends.
        first = np.minimum.reduceat(np.where(left != self.letters[right], nth, sizes[row]), heads)
        last = np.maximum.reduceat(np.where(left != self.letters[right + shift[row]], nth, -1), heads)
        return np.where(np.where(shift == 0, first == last, last < first), first, -1)


def _parts(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Runs of elements whose sizes add up to at most ``most``; a larger element is a run of its own."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, side="right")))
        yield slice(start, stop)
        start = stop


def _half_groups(words: DataFrame) -> DataFrame:
    """Every word once for each group it belongs to: group, shorter, back, word and n.

    A group holds words of ``shorter`` letters and of one more that share their first half or, if
    ``back``, their second.
    """
    size = F.length("word")

    def half(shorter: Column, back: bool) -> Column:
        first = F.floor(shorter / 2).cast("int")
        rest = shorter - first
        part = F.substring("word", size - rest + 1, rest) if back else F.substring("word", F.lit(1), first)
        return F.struct(F.concat_ws(" ", shorter, F.lit(back), part).alias("group"), shorter.alias("shorter"), F.lit(back).alias("back"))

    return words.select(F.explode(F.array(*(half(s, b) for s in (size, size - 1) for b in (False, True)))).alias("g"),
                        "word", "n").select("g.*", "word", "n")


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """For every word with another one edit away: word, n_near (how many there are) and near, the most frequent (n, word).

    ``words`` holds distinct words of Latin letters in ``word`` and their frequency in ``n``. Of equally
    frequent near words the smallest in code-point order counts.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_cells(batches):
            word = table.column("word").combine_chunks()
            sizes = pc.binary_length(word).to_numpy().astype(np.int64)
            trie = Trie(np.frombuffer(b"".join(word.to_pylist()), np.uint8), sizes, group)
            n, shorter, back, part, across = (table.column(c).to_numpy() for c in ("n", "shorter", "back", "part", "across"))
            found = [np.zeros((2, 0), np.int64)]
            for a, b, at in trie.near():
                # Each pair counts once: in the group of its shorter word, and in that of its first half if it shares it.
                once = (np.minimum(sizes[a], sizes[b]) == shorter[a]) & (~back[a] | (at < shorter[a] // 2))
                once &= ~across[a] | (part[a] != part[b])
                found.append(np.stack([a[once], b[once]]))
            a, b = np.concatenate(found, axis=1)
            # The most frequent near word of each word comes first; equal words have equal bytes in Latin-1 order.
            alphabetical = np.empty(len(word), np.int64)
            alphabetical[pc.sort_indices(word).to_numpy()] = np.arange(len(word))
            order = np.lexsort([alphabetical[b], -n[b], a])
            a, b = a[order], b[order]
            first = np.flatnonzero(np.diff(a, prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [word.take(pa.array(a[first])), pa.array(np.diff(first, append=len(a))), pa.array(n[b[first]]),
                 word.take(pa.array(b[first]))], ["word", "n_near", "near_n", "near"])

    dealt = deal_in_cells(_half_groups(words), "group", "word", group_words).select(
        "cell", "shorter", "back", "part", "across", F.encode("word", "ISO-8859-1").alias("word"), "n")
    dealt = dealt.repartition("cell").sortWithinPartitions("cell")
    rows = dealt.mapInArrow(search, "word binary, n_near long, near_n long, near binary").select(
        F.decode("word", "ISO-8859-1").alias("word"), "n_near",
        F.struct((-F.col("near_n")).alias("less"), F.decode("near", "ISO-8859-1").alias("word")).alias("near"))
    return rows.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near")).select(
        "word", "n_near", F.struct((-F.col("near.less")).alias("n"), "near.word").alias("near"))


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO,
                      group_words: int = GROUP_WORDS) -> DataFrame:
    """The usual form of every word of a corpus: word, form, root, n, n_near and form_n.

    Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z in lower case, at least
    ``min_letters`` long and found at least ``min_count`` times. ``n`` counts a word's occurrences and
    ``n_near`` the words one inserted, deleted or replaced letter away. ``form`` is the most frequent of
    those (ties: the smallest in code-point order) if its count ``form_n`` is at least ``ratio`` times n,
    else null. ``root`` is where following the forms ends; a word without a form is its own root.
    Null and empty texts have no words, repeated rows count again, and only the column text is read.
    """
    words = write_once(count_words(docs, min_letters, min_count), "words")
    usual = F.col("near.n") >= ratio * F.col("n")
    found = write_once(words.join(near_words(words, group_words), "word", "left").select(
        "word", F.when(usual, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near.n")).alias("form_n")), "forms")
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; counts grow ``ratio``-fold at each step, so chains are short
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = write_once(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
