"""From raw documents to training sequences, in five stages.

Each stage gets what the one before it kept. All but the last return the columns of the table of documents. A stage
writes what it decides about each row as a narrow table and removes everything else that it wrote on the way. Such a
table has as many rows as the documents, so it is joined by merging at every size.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from windlog.llm import language, mixing, near_text, packing, secrets
from windlog.llm.staging import discard, documents_of, settled, staged


def placed(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key``: the file and row they are read from, since ids may be missing or repeated.

    Documents that come from elsewhere are written first.
    """
    key = F.concat_ws("-", F.hex(F.xxhash64("_metadata.file_path")), "_metadata.row_index").alias("row_key")
    try:
        return docs.select(*docs.columns, key)
    except AnalysisException:
        return staged(docs, "documents").select(*docs.columns, key)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model knows; ``lang`` becomes the identified one."""
    rows = placed(docs)
    key = F.col("row_key").alias("doc_id")

    def found() -> DataFrame:
        texts = rows.select(key, "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
        return language.identify(texts, language.fit(rows.select(key, "text", "lang"))).where("kept").select(F.col("doc_id").alias("key"), "language")
    return rows.join(settled(spark, found, "known").hint("merge"), F.col("row_key") == F.col("key")).withColumn("lang", F.col("language")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies, the one with the smallest id; repeated rows are copies too."""
    rows = placed(docs)

    def kept() -> DataFrame:
        numbered = staged(rows.select("row_key", "doc_id", "text", F.monotonically_increasing_id().alias("number")), "numbered")
        groups = near_text.near_copies(numbered.select(F.col("number").alias("doc_id"), "text")).select(
            F.col("doc_id").alias("of"), "component_id", "n_shingles")
        # Texts without words are nobody's near-copies, but rows that repeat one have its id.
        repeated = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
        first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "number", "row_key"))["row_key"]
        return numbered.select("number", "row_key", "doc_id").join(groups, F.col("number") == F.col("of")).groupBy(
            F.when(repeated, F.col("doc_id")).alias("id"), F.when(~repeated, F.col("component_id")).alias("component")).agg(first.alias("key")).select("key")
    return rows.join(settled(spark, kept, "kept").hint("merge"), F.col("row_key") == F.col("key"), "left_semi").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets cut out of their texts."""
    clean = secrets.redact_secrets(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    whole = F.struct(*docs.columns).alias("document")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", "source", whole)
    return mixing.mix_sources(rows, others=("document",)).where("copies > 0").select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their place in training sequences."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("language identification", known_language),
    ("near-copies", without_near_copies),
    ("secret scan", without_secrets),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each result is written before the next stage reads it."""
    docs, before = documents_of(spark, sf_dir), []
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
        discard(*before)
        before = [docs]
    return docs
