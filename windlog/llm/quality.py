"""Quality rules as a ledger: every rule is measured once, policies are applied to the stored bits afterwards.

The ledger holds the measurements of each document and one bit for each rule that it fails. A policy is a
version's set of rules. Applying another version, or asking what each rule removes on its own, is bitwise
arithmetic on the ledger and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from windlog.llm.staging import documents_of
from windlog.llm.words import TextSlice, distinct_within, slices, windows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

#: Rule name to the condition under which a document fails it. A rule's bit is its position; append new ones.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

#: Policy versions, each with the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "odd_word_length"),
}

WINDOW = 5
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _dup_lines(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """For each text: lines with a word that equal an earlier line, and lines with a word."""
    breaks = np.flatnonzero(part.data == 10)
    starts = np.union1d(part.offsets[:-1], breaks + 1)
    ends = np.append(starts[1:], len(part.data))
    ends -= np.isin(ends - 1, breaks, assume_unique=True)
    words = np.searchsorted(part.spans[0], ends) - np.searchsorted(part.spans[0], starts)
    starts, ends = starts[words > 0], ends[words > 0]
    texts = np.searchsorted(part.offsets, starts, "right") - 1
    first = distinct_within(texts, part.hashes(starts, ends))
    lines = np.bincount(texts, minlength=len(part))
    return lines - np.bincount(texts[first], minlength=len(part)), lines


def _repeat_words(part: TextSlice) -> np.ndarray:
    """For each text: words inside runs of ``WINDOW`` words that occur more than once in it."""
    runs, at = windows(part, part.hashes(*part.spans), WINDOW)
    texts = part.text_of_word[at].astype(np.uint64)
    _, where, times = np.unique(runs ^ (texts * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    again = at[times[where] > 1]
    change = np.bincount(again, minlength=len(part.text_of_word) + 1)[:len(part.text_of_word) + 1].astype(np.int64)
    ended = np.bincount(again + WINDOW, minlength=len(change))[:len(change)]
    covered = np.cumsum(change - ended)[:len(part.text_of_word)] > 0
    return np.bincount(part.text_of_word[covered], minlength=len(part))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            dup, lines = _dup_lines(part)
            columns = [
                np.diff(part.first_word), part.sums(part.solid & ((part.data & 0xC0) != 0x80)),
                part.sums(_SYMBOL[part.data]), dup, _repeat_words(part), lines]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.first, len(part)), *(pa.array(x.astype(np.int64)) for x in columns)],
                ["doc_id", *MEASURES])


def rule_ledger(documents: DataFrame) -> DataFrame:
    """Measurements and failure bits of each document: doc_id, the columns of ``MEASURES`` and ``failed``.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty, with zero in every
    measurement. Each input row gives one row, repeated ones too; an empty table gives none.
    """
    kind = dict(documents.dtypes)["doc_id"]
    measured = documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _measure, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(0) for bit, fails in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("long"))


def policy_mask(version: str) -> int:
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[version])


def fails(version: str) -> Column:
    """Whether a row of the ledger fails any rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(version))) != 0


def ablations(ledger: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects."""
    broken = F.col("failed").bitwiseAND(F.lit(policy_mask(version)))
    counts = ledger.groupBy(broken.alias("bits")).agg(F.count("*").alias("n"))  # a row for each combination of rules
    rules = [F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
             for bit, rule in enumerate(RULES) if rule in POLICIES[version]]
    count = F.coalesce("n", F.lit(0))
    return counts.select("bits", "n", F.explode(F.array(*rules)).alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, count).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), count).otherwise(0)).alias("only_this_rule"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of all documents, with the verdicts of the base policy and of version 1."""
    return rule_ledger(documents_of(spark, tables_dir)).select(
        "doc_id", *MEASURES, "failed", fails("base").alias("base_failed"), (~fails("v1")).alias("kept"))
