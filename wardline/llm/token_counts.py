"""Token counts of texts under a unigram model, worked out on a trie of their words.

The best split of a word into vocabulary pieces is found from the best splits of its
prefixes. Words that share a prefix share that work: the distinct words are the ends of a
trie, and sorting them walks it depth first, so only the scores along the current path are
kept. Each word's token count is stored at its end and looked up for every text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read_table, text_slices, texts_as_str
from wardline.llm.tokenizing import MAX_WORDS, tokenizer_path

WORD_START = "▁"


class UnigramTrie:
    """Best splits into scored pieces, computed once for every distinct prefix.

    ``scores`` are log probabilities. A character that no piece covers costs one token for
    each of its UTF-8 bytes, each less likely than any piece.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 1.0

    def counts(self, words: list[str]) -> dict[str, int]:
        """The number of tokens in the best split of each word; the shorter of equally good ones."""
        out = {}
        before, best = "", [(0.0, 0)]  # best[i]: score and minus the tokens of the path's first i characters
        scores, longest = self.scores.get, self.longest
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "replace"))
                score, tokens = best[end - 1]
                top = (score + size * self.byte_score, tokens - size)
                for start in range(max(0, end - longest), end):
                    piece = scores(word[start:end])
                    if piece is not None:
                        score, tokens = best[start]
                        if (found := (score + piece, tokens - 1)) > top:
                            top = found
                best.append(top)
            out[word] = -best[-1][1]
            before = word
        return out


def vocabulary_scores(path: str) -> dict[str, float]:
    """Log probabilities for the pieces of a SentencePiece file, by their rank in it (Zipf's law)."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=path)
    known = [i for i in range(pieces.vocab_size())
             if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(known))))
    return {pieces.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(known)}


def count_tokens(docs: DataFrame, keep: list[str], vocabulary: str) -> DataFrame:
    """Count the words and tokens of every whole text.

    Returns one row per row of ``docs``: ``doc``, a struct of the columns ``keep``; n_words; and
    n_tokens. Words are what white space separates. Null and empty texts have none of either.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = UnigramTrie(vocabulary_scores(vocabulary))
        known: dict[str, int] = {}
        for batch in text_slices(batches):
            texts = [t.split() for t in texts_as_str(batch.column("text"))]
            if len(known) > MAX_WORDS:
                known = {}
            new = set().union(*texts).difference(known)
            known.update((word[1:], n) for word, n in trie.counts([WORD_START + w for w in new]).items())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(map(len, texts), pa.int64()),
                 pa.array((sum(map(known.__getitem__, t)) for t in texts), pa.int64())], ["doc", "n_words", "n_tokens"])

    frame = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), F.col("text").cast("string").alias("text"))
    return frame.mapInArrow(count, f"doc {frame.schema['doc'].dataType.simpleString()}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document of a folder."""
    counted = count_tokens(read_table(spark, folder, "documents"), ["doc_id"], tokenizer_path("piece_bpe_32k.model"))
    return counted.select("doc.doc_id", "n_words", "n_tokens")
