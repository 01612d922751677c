"""Prepares a corpus for training: from raw documents to packed sequences.

Every stage takes the documents that the one before kept and returns documents
with the same columns; the first fills in missing languages; mixing adds ``slot`` and ``place``, the order in which
the last stage packs them, and that returns the packed pieces.  Stages are written
as Parquet in between, so a lost executor never repeats more than one stage.

Odd input: rows that share an id are judged by their own texts, and of repeated
rows one stays; a null text is rejected by the first stage.  Extra columns are
carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.common import materialize, text_key
from larkspur.llm.language import UNDETERMINED, identify_language, learn_profiles, with_fold
from larkspur.llm.mixing import mix_sources, with_bytes
from larkspur.llm.ngram_join import join_by_ngrams
from larkspur.llm.packing import pack_documents
from larkspur.llm.repeats import remove_repeats
from larkspur.sources.tables import read_table


def keep_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give documents without a ``lang`` the language they are in, and drop those that are in none.

    Without any labelled text there are no languages to tell apart, and letters alone decide.
    """
    profiles = learn_profiles(with_fold(docs).where(~F.col("held_out")))
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, profiles).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of similar texts, with the smallest id there.

    Rows are told apart by id and text.  Of rows that share both, the one whose
    other columns sort first as JSON stays.
    """
    row_key = F.struct("doc_id", text_key(F.col("text")).alias("text_key"))
    linked = join_by_ngrams(docs.select(row_key.alias("doc_id"), "text"))
    keys = linked.groupBy(F.col("doc_id").alias("_key")).agg(F.min("component_id").alias("_first"), F.count("*").alias("_rows"))
    keys = materialize(keys.where("_key != _first OR _rows > 1"), "repeated-rows")
    keyed = docs.withColumn("_key", row_key)
    kept = keyed.join(keys, "_key", "left_anti").select(*docs.columns)
    repeated = keys.where("_key = _first")
    if repeated.isEmpty():
        return kept
    row = F.struct(*docs.columns)
    one = keyed.join(repeated, "_key", "left_semi").groupBy("_key").agg(F.min_by(row, F.to_json(row)).alias("_row"))
    return kept.unionByName(one.select("_row.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the passages that stand in several places out of the texts, and drop texts of which nothing is left."""
    cut = remove_repeats(docs, whole_characters=True).withColumn("text", F.col("kept").cast("string")).where("n_removed = 0 OR text <> ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Store the documents in the order of their slots, so that sources are mixed at their weights throughout."""
    mixed = mix_sources(with_bytes(docs))
    kept = [c for c in docs.columns if c.lower() not in ("slot", "place")]
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select(*kept, "slot", "place")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents, in their mixed order, in sequences of 1024 tokens; each piece has its language."""
    return pack_documents(docs, order=["slot", "place"], carried=["lang"])


STAGES = [
    ("language ID", keep_language),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources", mix_by_source),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
