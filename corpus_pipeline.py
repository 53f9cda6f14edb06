"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before it kept.
All but the last return the columns of ``documents``; :func:`run` saves every stage's
result in the shared folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.llm.bpe import BpeCodec
from vetload.llm.factorisation import score_quality, train_quality_model
from vetload.llm.jobs import word_tokenizer
from vetload.llm.packing import packed_documents
from vetload.llm.quality_rules import passes, rule_ledger
from vetload.llm.repeats import without_repeats
from vetload.llm.simhash import near_duplicate_groups
from vetload.llm.storage import write_and_read

MIN_QUALITY = 0.3
REPEATED_BYTES = 240  # shorter than about any fifty words of running text


def _with_row(docs: DataFrame) -> DataFrame:
    """The documents with all their columns once more in ``row``, for operators to hand through."""
    return docs.select("*", F.struct(*docs.columns).alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below ``MIN_QUALITY``."""
    model = train_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(_with_row(docs), model, id_col="row").filter(F.col("score") >= MIN_QUALITY).select("row.*")


def keep_passing_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the rules of the web policy."""
    return rule_ledger(_with_row(docs), id_col="row").filter(passes("web-1")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest id.

    Rows are told apart by a number of their own, as ids may be repeated or NULL; NULL
    counts as the largest id.
    """
    # saved, so that each row has the same number in both uses
    numbered = write_and_read(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered")
    ranked = numbered.select(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_number").alias("rank"), "text")
    others = near_duplicate_groups(ranked, id_col="rank").filter("not (rank <=> component_id)")
    return numbered.join(others.select("rank.row_number"), "row_number", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of ``REPEATED_BYTES`` or more that occur more than once; documents left without text go.

    A character that a cut leaves incomplete goes too; ``n_chars`` is counted anew.
    """
    others = [c for c in docs.columns if c != "text"]
    cut = without_repeats(docs.select(F.struct(*others).alias("row"), "text"), id_col="row", length=REPEATED_BYTES)
    text = F.col("kept").cast("string")
    whole = F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))).otherwise(text)
    return (cut.select("row.*", whole.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
            .filter(F.trim("text") != "").select(docs.columns))


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens."""
    return packed_documents(BpeCodec(spark, word_tokenizer()).encode(docs))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_passing_rules),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
