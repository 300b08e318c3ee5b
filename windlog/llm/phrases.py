"""Phrases whose words keep company: each is counted against the counts of the parts it can be cut into.

Counts are found one length after another. A phrase can only be frequent if its first and its last words but one are,
so longer phrases are counted only where both are in the sorted arrays of the length before. The frequent phrases then
form two streams: one ordered by how a phrase begins, one by how it ends. Merge joins walk each beside the
counts and give a phrase the counts of its left and right parts; the same walk shows which part has an extension that
nearly always goes with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from windlog.llm.arrays import SortedArrays, sorted_arrays, tallied
from windlog.llm.staging import documents_of, staged
from windlog.llm.words import TextSlice, byte_view, mix, slices, windows

LONGEST, FEWEST, BEST = 4, 30, 2000
#: Texts are told apart by so many marks. A phrase is written out only from texts with the mark of one that holds it.
MARKS = 1 << 16

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
_APART = _BREAK.copy()
_APART[[9, 32]] = True


class Pieces(TextSlice):
    """Words between blanks and punctuation; runs of words stay between two marks of punctuation or line ends."""

    @cached_property
    def solid(self) -> np.ndarray:
        return ~_APART[self.data]

    @cached_property
    def text(self) -> np.ndarray:
        """Which text each word is in."""
        return np.repeat(np.arange(len(self)), np.diff(self.first_word))

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.cumsum(_BREAK[self.data])[self.spans[0]] + self.text if len(self.spans[0]) else self.text


def _langs(column: pa.Array) -> np.ndarray:
    data, offsets = byte_view(column)
    return TextSlice(0, data[offsets[0]:offsets[-1]], offsets - offsets[0]).hashes(offsets[:-1] - offsets[0], offsets[1:] - offsets[0])


def _runs(part: Pieces, langs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``length`` words, different for each language, and the index of each run's first word."""
    if not length:
        return mix(langs[part.text]).view(np.int64), np.arange(len(part.text))
    keys, at = windows(part, part.hashes(*part.spans, fold=True), length)
    return mix(keys ^ langs[part.text[at]]).view(np.int64), at


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[Pieces, np.ndarray, np.ndarray]]:
    """Slices of the texts, with hashes of their languages and a mark that a text shares with few others."""
    langs = _langs(batch.column("lang"))
    for part in slices(batch.column("text")):
        part = Pieces(part.first, part.data, part.offsets)
        yield part, langs[part.first:part.first + len(part)], (part.hashes(part.offsets[:-1], part.offsets[1:]) % MARKS).astype(np.int64)


def _longer(part: Pieces, langs: np.ndarray, length: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs whose first and last words but one are frequent; ``frequent`` tells it by the index of the first word."""
    keys, at = _runs(part, langs, length)
    held = frequent[at] & frequent[at + 1]
    return keys[held], at[held]


def _flags(part: Pieces, at: np.ndarray) -> np.ndarray:
    flags = np.zeros(len(part.text) + 1, bool)
    flags[at] = True
    return flags


def _counter(length: int, shorter: SortedArrays | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for part, langs, marks in _parts(batch):
                if shorter is None:  # the empty phrase counts all words of a language
                    found, at = map(np.concatenate, zip(_runs(part, langs, 0), _runs(part, langs, 1), strict=True))
                else:
                    known, begins = _runs(part, langs, length - 1)
                    found, at = _longer(part, langs, length, _flags(part, begins[shorter.look_up(known)[0] >= 0]))
                yield found, marks[part.text[at]]
    return lambda batches: tallied(keys(batches))


def _namer(frequent: list[SortedArrays]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes out the frequent phrases with their counts, each from the few texts that have its mark."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named: dict[int, tuple[str, bytes, int]] = {}
            known = batch.column("lang").to_pylist()
            for part, hashes, marks in _parts(batch):
                starts, ends = part.spans
                raw, flags = part.data.tobytes().lower(), np.ones(len(part.text) + 1, bool)
                for length in range(LONGEST + 1):
                    keys, at = _longer(part, hashes, length, flags)
                    place, n, mark = frequent[max(length, 1) - 1].look_up(keys)
                    if length:
                        flags = _flags(part, at[place >= 0])
                    for k in np.flatnonzero((place >= 0) & (mark == marks[part.text[at]])).tolist():
                        if (key := int(keys[k])) not in named:
                            words = [raw[starts[i]:ends[i]] for i in range(at[k], at[k] + length)]
                            named[key] = known[part.first + int(part.text[at[k]])], b" ".join(words), int(n[k])
            langs, texts, counts = zip(*named.values(), strict=True) if named else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                                             ["lang", "phrase", "n"])
    return name


def frequent_phrases(documents: DataFrame, fewest: int = FEWEST) -> DataFrame:
    """Columns lang, phrase and n of all phrases of 1 to ``LONGEST`` words that occur ``fewest`` times or more.

    The phrase without words counts all words of the language.
    """
    texts = documents.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    found: list[SortedArrays] = []
    for length in range(1, LONGEST + 1):
        counts = texts.mapInArrow(_counter(length, found[-1] if found else None), "key long, n long, mark long")
        counts = staged(counts.groupBy("key").agg(F.sum("n").alias("n"), F.min("mark").alias("mark")).where(F.col("n") >= fewest), "phrase-counts")
        found.append(sorted_arrays(counts, "phrase-arrays"))
    return staged(texts.mapInArrow(_namer(found), "lang string, phrase string, n long").distinct(), "phrases")


def _words(phrase: str, first: Column | int, count: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def collocations(documents: DataFrame, fewest: int = FEWEST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to four words of each language.

    Reads ``text`` and ``lang``; other columns are ignored. A null language is ``und``, a null text has no words, and
    repeated rows count as often as they occur. A phrase that occurs ``a`` times is cut where ``a`` is least against
    the counts ``l`` and ``r`` of its parts. Its score is ``2000000 * a / (l + r)``, rounded down. Phrases are left out if a
    longer one around them occurs at least 80% as often. Returns lang, rank, phrase, a, l, r, n (words of
    the language) and score. Tables without such phrases, and empty ones, give no rows.
    """
    counts = frequent_phrases(documents, fewest)
    size = F.size(F.split("phrase", " "))
    cuts = counts.where("phrase LIKE '% %'").select("lang", "phrase", F.col("n").alias("a"), size.alias("words"),
                                                     F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("*", _words("phrase", 1, F.col("cut")).alias("begin"),
                       _words("phrase", F.col("cut") + 1, F.col("words") - F.col("cut")).alias("end"))
    # Ordered by how phrases begin, then by how they end; the hint makes both joins walk sorted streams.
    left = counts.select(F.col("lang").alias("left_lang"), F.col("phrase").alias("left_part"), F.col("n").alias("l")).hint("merge")
    right = counts.select(F.col("lang").alias("right_lang"), F.col("phrase").alias("right_part"), F.col("n").alias("r")).hint("merge")
    cuts = cuts.join(left, (F.col("lang") == F.col("left_lang")) & (F.col("begin") == F.col("left_part")))
    cuts = cuts.join(right, (F.col("lang") == F.col("right_lang")) & (F.col("end") == F.col("right_part")))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)")
    cuts = staged(cuts.select("lang", "phrase", "words", "cut", "begin", "end", "a", "l", "r", score.alias("score")), "phrase-cuts")
    # A phrase one word longer is enough: a still longer one occurs no more often than those inside it.
    swallowed = cuts.where("cut = words - 1 AND cut > 1 AND 100 * a >= 80 * l").select("lang", F.col("begin").alias("phrase")).unionByName(
        cuts.where("cut = 1 AND words > 2 AND 100 * a >= 80 * r").select("lang", F.col("end").alias("phrase")))
    order = F.col("score") * LONGEST + F.col("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(*[F.min_by(c, order).alias(c) for c in ("l", "r", "score")])
    scored = scored.join(swallowed.hint("merge"), ["lang", "phrase"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = counts.where("phrase = ''").select("lang", "n")
    return scored.withColumn("rank", rank).where(F.col("rank") <= best).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(documents_of(spark, tables_dir))
