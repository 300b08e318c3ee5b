"""Texts scored by an interpolated modified Kneser-Ney model of word pairs.

The pairs of all training texts are counted in Spark and written as sorted arrays, which the scoring workers map
into memory. A pair is worth its count less a discount; what the discounts free goes to the word's own
probability, which rests on how many different words it follows. The model grows with the corpus and is never
gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from windlog.llm.arrays import SortedArrays, sorted_arrays, tallied
from windlog.llm.staging import documents_of, staged
from windlog.llm.words import TextSlice, slices

#: Key of the token that ends every text.
END = -1
_LOW = (1 << 32) - 1


def _tokens(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens of a slice, an end after each text's words, and where each text's tokens begin."""
    keys = np.insert(part.hashes(*part.spans, fold=True).view(np.int64), part.first_word[1:], END)
    return keys, part.first_word[:-1] + np.arange(len(part))


def _pairs(tokens: np.ndarray, first: np.ndarray, begin: int) -> np.ndarray:
    """Each token's place behind that of the token before it; ``begin`` stands before a text."""
    before = np.append(0, tokens[:-1])
    before[first] = begin
    return before << 32 | tokens


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return tallied((_tokens(part)[0],) for batch in batches for part in slices(batch.column("text")))


def _count_pairs(words: SortedArrays) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray]]:
        for batch in batches:
            for part in slices(batch.column("text"), 1 << 20):
                keys, first = _tokens(part)
                yield _pairs(words.look_up(keys)[0], first, words.size),
    return lambda batches: tallied(pairs(batches))


def discounts(table: DataFrame, count: Column) -> np.ndarray:
    """Discounts of the counts 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n = [float(x) for x in table.agg(*[F.count_if(count == k) for k in range(1, 5)]).head()]
    if not n[0] or not n[1] or not n[2]:
        return np.array([0, 0.5, 1, 1.5])  # too few counts to tell
    share = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(k - (k + 1) * share * n[k] / n[k - 1], 0.01, k) for k in (1, 2, 3))])


@dataclass(frozen=True)
class PairModel:
    """``words`` has counts, ``followers`` (by place) how many words each comes after, ``leaders`` how many words come
    after each once, twice and more often, ``pairs`` the counts of pairs."""

    words: SortedArrays
    followers: SortedArrays
    leaders: SortedArrays
    pairs: SortedArrays
    tokens: int
    texts: int
    kinds: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    freed: float

    def score(self, keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count and log10 probability of each token."""
        distinct, back = np.unique(keys, return_inverse=True)
        place, seen = self.words.look_up(distinct)
        after = self.followers.look_up(place)[1]
        # What the discounts free is shared by all known words and one for the unknown.
        own = (np.maximum(after - self.word_discounts[np.minimum(after, 3)], 0) + self.freed / (self.words.size + 1)) / self.kinds \
            if self.kinds else np.ones(len(distinct))
        once, twice, more = self.leaders.look_up(place)[1:]
        spared = np.stack([once, twice, more], axis=1) @ self.pair_discounts[1:]
        begin = [v[0] for v in self.leaders.look_up(np.array([self.words.size]))[1:]]
        led, left = seen[back], spared[back]
        led, left = np.append(0, led[:-1]), np.append(0.0, left[:-1])
        led[first], left[first] = self.texts, np.dot(begin, self.pair_discounts[1:])
        places = place[back]
        pairs = _pairs(places, first, self.words.size)
        count = np.where((led > 0) & (places >= 0), self.pairs.look_up(pairs)[1], 0)
        chance = np.where(led > 0, (count - self.pair_discounts[np.minimum(count, 3)] + left * own[back]) / np.maximum(led, 1), own[back])
        return seen[back], np.log10(chance)


def fit(texts: DataFrame) -> PairModel:
    """Count the words and pairs of ``text`` in all rows; a null text has only its end."""
    texts = texts.select(F.col("text").cast("string").alias("text"))
    total = F.sum("n").alias("n")
    words = staged(texts.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(total), "words")
    tokens, ends = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("key") == END, F.col("n"))), F.lit(0))).head()
    known = sorted_arrays(words, "word-arrays")
    if known.size >= 1 << 31:
        raise ValueError("a model of pairs holds fewer than 2**31 different words")
    pairs = staged(texts.mapInArrow(_count_pairs(known), "key long, n long").groupBy("key").agg(total), "pairs")
    after = staged(pairs.groupBy(F.col("key").bitwiseAND(_LOW).alias("key")).agg(F.count("*").alias("n")), "followers")
    n = F.col("n")
    leaders = pairs.groupBy(F.shiftright("key", 32).alias("key")).agg(
        F.count_if(n == 1).alias("once"), F.count_if(n == 2).alias("twice"), F.count_if(n > 2).alias("more"))
    less = discounts(after, n)
    kinds, *shares = after.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(n == 1), F.count_if(n == 2), F.count_if(n > 2)).head()
    return PairModel(known, sorted_arrays(after, "follower-arrays"), sorted_arrays(leaders, "leader-arrays"), sorted_arrays(pairs, "pair-arrays"),
                     tokens, ends, kinds, discounts(pairs, n), less, float(np.dot(shares, less[1:])))


def _scorer(model: PairModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = model.tokens + 0.5 * (model.words.size + 1)
        for batch in batches:
            for part in slices(batch.column("text"), 1 << 20):
                keys, first = _tokens(part)
                seen, chance = model.score(keys, first)
                base = np.log10((seen + 0.5) / spread)
                sums = [np.add.reduceat(v, first) for v in ((seen > 0).astype(np.int64), base, chance)]
                others = [c.slice(part.first, len(part)) for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != "text"]
                yield pa.RecordBatch.from_arrays([*others, pa.array(np.diff(np.append(first, len(keys)))), *map(pa.array, sums)],
                                                 [*(n for n in batch.schema.names if n != "text"), "n_tokens", "n_known", "base_score", "score"])
    return score


def score_texts(documents: DataFrame, model: PairModel) -> DataFrame:
    """Log10 probability of each text.

    Reads ``doc_id`` and ``text``; other columns are ignored. Tokens are words, with A-Z as a-z, and an end, so a null or
    empty text is one token. Returns for every row, repeated ones too: doc_id, n_tokens, n_known (tokens that are in the
    training texts), base_score (each token by its own count, plus a half) and score (the model's).
    The perplexity is ``10 ** (-score / n_tokens)``. An empty table gives no rows.
    """
    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _scorer(model), f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, scored by a model of those that a checksum of their id doesn't hold out (a fifth, and those without one)."""
    documents = documents_of(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(True))
    model = fit(documents.where(~held_out))
    return score_texts(documents, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
