"""Language identification by Bayesian evidence fusion.

The text's likelihood comes from three-letter sequences. It is combined with how often a declared language
goes with each true one, and with a prior for the host that shares strength upwards: a host's counts are smoothed
towards those of its address suffix, and these towards the whole corpus. All counts are grouped aggregates of a first
decision made from the texts alone. One hypothesis, ``und``, takes every sequence as equally likely; it wins for
texts in no known language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from windlog.llm.staging import documents_of, staged
from windlog.llm.words import TextSlice, slices

UNKNOWN = "und"
BUCKETS = 1 << 14
#: Labelled documents of each language that the text model is fitted on.
SAMPLE = 1000
#: Neighbouring sequences overlap, so a text's evidence counts as this many independent ones at most.
EVIDENCE = 200
#: Log-odds against ``und``: a few odd words don't make a short text one in no language.
DOUBT = 12.0
#: Documents that the wider group counts as, when a host's or suffix's prior is smoothed towards it.
STRENGTH = 20.0

_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER[128:] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32


def _sequences(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the three-byte sequences that hold a letter, and the text that each is from.

    Capitals count as small letters, also accented Latin ones, and everything that isn't a letter as one space.
    """
    data = _FOLD[part.data]
    after = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data[after] += 32
    letter = _LETTER[data]
    data[~letter] = 32
    code = data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:] if len(data) > 2 else np.zeros(0, np.uint32)
    use = letter[1:-1].copy() if len(data) > 2 else np.zeros(0, bool)
    edges = part.offsets[1:-1]
    for back in (1, 2):  # not across texts
        use[edges[(edges >= back) & (edges - back < len(use))] - back] = False
    at = np.flatnonzero(use)
    texts = np.searchsorted(part.offsets, at, "right") - 1
    return (code[at] * np.uint32(2654435761)) >> np.uint32(18), texts


@dataclass
class TextModel:
    """Log-likelihoods of sequences (a row for each bucket, a column for each language, the last for ``und``)."""

    languages: list[str]
    weights: np.ndarray


def fit(documents: DataFrame, sample: int = SAMPLE) -> TextModel:
    """Count sequences in a bounded sample of documents with ``doc_id``, ``text`` and a label ``lang``.

    The sample is the ``sample`` documents of each language whose ids hash lowest.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = documents.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("lang", "doc_id").withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= sample).select(F.col("doc_id").alias("id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column("lang").to_pylist()
            for part in slices(batch.column("text")):
                buckets, texts = _sequences(part)
                for t, own in enumerate(np.split(buckets, np.searchsorted(texts, np.arange(1, len(part))))):
                    lang = labels[part.first + t]
                    total[lang] = total.get(lang, 0) + np.bincount(own, minlength=BUCKETS)
        for lang, n in total.items():
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(n[some])], ["lang", "bucket", "n"])

    rows = documents.select("doc_id", "lang", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("lang", "text").mapInArrow(
        count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r.lang for r in rows})
    counts = np.full((BUCKETS, len(languages) + 1), 0.5)
    for r in rows:
        counts[r.bucket, languages.index(r.lang)] += r.n
    counts[:, -1] = 1
    return TextModel([*languages, UNKNOWN], np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _scorer(model: TextModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                buckets, texts = _sequences(part)
                n = np.bincount(texts, minlength=len(part))
                scores = np.stack([np.bincount(texts, model.weights[buckets, k], len(part)) for k in range(len(model.languages))], axis=1)
                scores *= (np.minimum(n, EVIDENCE) / np.maximum(n, 1))[:, None]
                scores[:, -1] -= DOUBT
                scores[part.sums(_LETTER[_FOLD[part.data]]) == 0, -1] = 50  # no letters: no language
                own = batch.slice(part.first, len(part))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * scores.shape[1]), pa.array(scores.ravel()))
                best = pa.array([model.languages[k] for k in scores.argmax(axis=1)], pa.string())
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("declared"), own.column("host"), lists, best],
                                                 ["doc_id", "declared", "host", "scores", "guess"])
    return score


def _shares(counts: DataFrame, key: str, parent: Column) -> DataFrame:
    """Each key's shares of the languages, smoothed towards the parent's."""
    total = F.aggregate("counts", F.lit(0.0), lambda t, x: t + x)
    return counts.withColumn(f"{key}_shares", F.zip_with("counts", parent, lambda n, p: (n + STRENGTH * p) / (total + STRENGTH))).drop("counts")


def identify(documents: DataFrame, model: TextModel) -> DataFrame:
    """The language of each document and its probability: doc_id, language, probability, kept.

    Reads ``doc_id``, ``text``, and the text columns ``declared`` (the language that the source states) and
    ``host``; either may be null, which is no evidence. Other columns are ignored. A text that is null, empty or
    without letters has the language ``und`` and isn't kept, nor is a text in no language of the model. Each
    input row gives one row, repeated ones too; an empty table gives none.
    """
    kind = dict(documents.dtypes)["doc_id"]
    scored = staged(documents.select("doc_id", F.col("text").cast("string").alias("text"), F.lower("declared").alias("declared"),
                                     F.lower("host").alias("host")).mapInArrow(
        _scorer(model), f"doc_id {kind}, declared string, host string, scores array<double>, guess string"), "languages")
    languages = model.languages

    def summed(df: DataFrame, *keys: str) -> DataFrame:
        sums = [F.sum(F.col(f"n{k}")).alias(f"n{k}") for k in range(len(languages))]
        return df.groupBy(*keys).agg(*sums)

    def listed(df: DataFrame) -> DataFrame:
        names = [f"n{k}" for k in range(len(languages))]
        return df.withColumn("counts", F.array(*names)).drop(*names)

    ones = scored.withColumns({f"n{k}": (F.col("guess") == lang).cast("double") for k, lang in enumerate(languages)})
    hosts = staged(summed(ones, "host").withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1)), "hosts")
    everything = listed(summed(hosts)).head()
    counts = [n or 0.0 for n in everything["counts"]]
    whole = F.array(*(F.lit((n + 1) / (sum(counts) + len(counts))) for n in counts))
    suffixes = _shares(listed(summed(hosts, "suffix")), "suffix", whole).withColumnRenamed("suffix", "of_suffix")
    priors = _shares(listed(hosts).join(suffixes, F.col("suffix").eqNullSafe(F.col("of_suffix"))), "host", F.col("suffix_shares")).select(
        F.col("host").alias("of_host"), "host_shares")
    # How often each declaration comes with each language, among the documents of that language.
    stated = listed(summed(ones.where("declared IS NOT NULL"), "declared")).select(F.col("declared").alias("states"), F.zip_with(
        "counts", F.array(*(F.lit(n + STRENGTH) for n in counts)), lambda n, all_: (n + 0.01 * STRENGTH) / all_).alias("stated"))
    joined = scored.join(priors, F.col("host").eqNullSafe(F.col("of_host")), "left").join(stated, F.col("declared") == F.col("states"), "left")
    even = F.array(*[F.lit(1.0)] * len(languages))
    evidence = [F.col("scores"), F.transform("host_shares", F.ln), F.transform(F.coalesce("stated", even), F.ln)]
    total = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), evidence)
    top = F.array_max("total")
    weight = F.aggregate(F.transform("total", lambda x: F.exp(x - top)), F.lit(0.0), lambda t, x: t + x)
    language = F.element_at(F.array(*map(F.lit, languages)), F.array_position("total", top).cast("int"))
    return joined.withColumn("total", total).select("doc_id", language.alias("language"), (1 / weight).alias("probability")) \
        .withColumn("kept", F.col("language") != UNKNOWN)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; the table's language is the declared one, and a source counts as a host."""
    documents = documents_of(spark, tables_dir)
    return identify(documents.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host")), fit(documents))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its visible text, declared markup language, address suffix and host."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    declared = F.nullif(F.regexp_extract("html", r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]+)""", 1), F.lit(""))
    host = F.nullif(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1), F.lit(""))
    return identify(pages.select(F.col("page_id").alias("doc_id"), visible.alias("text"), declared.alias("declared"), host.alias("host")),
                    fit(documents_of(spark, tables_dir))).withColumnRenamed("doc_id", "page_id")
