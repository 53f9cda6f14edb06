"""Ready-made jobs: each applies one operator to a whole table of a folder.

Every job takes a session and the folder holding ``<table>.parquet`` and returns a
DataFrame with one row per document, page or vector unless it says otherwise.
"""

from __future__ import annotations

import hashlib
import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.llm import vector_search
from vetload.llm.bpe import BpeCodec
from vetload.llm.byte_bpe import ByteBpeCodec
from vetload.llm.centroids import cluster_vectors, integer_vectors
from vetload.llm.factorisation import score_quality, train_quality_model
from vetload.llm.labels import held_out
from vetload.llm.licenses import license_notices
from vetload.llm.merkle import fold_witness, leaf_digest, merkle_manifest, witness_digest
from vetload.llm.packing import packed_documents
from vetload.llm.quality_rules import passes, rule_ledger
from vetload.llm.repeats import without_repeats
from vetload.llm.simhash import near_duplicate_groups
from vetload.llm.storage import write_and_read
from vetload.llm.toxicity import score_toxicity, train_toxicity_model
from vetload.llm.url_rules import judge_urls, mine_url_rules


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again; token count and digests of both results."""
    documents = _table(spark, tables_dir, "documents")
    codec = BpeCodec(spark, word_tokenizer())
    return codec.decode(codec.encode(documents)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_ranks() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document at byte level and decode it again; token count and digests of both results."""
    codec = ByteBpeCodec(spark, byte_ranks())
    return codec.decode(codec.encode(_table(spark, tables_dir, "documents"))).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and failed quality rules of every document, and whether the policy keeps it."""
    ledger = rule_ledger(_table(spark, tables_dir, "documents"))
    return ledger.select("*", (~passes("base-1")).alias("base_failed"), passes("web-1").alias("kept"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL; rules are mined from page quality labels."""
    pages = _table(spark, tables_dir, "pages")
    labels = _table(spark, tables_dir, "labels").select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("unwanted"))
    return judge_urls(pages, mine_url_rules(pages.select("page_id", "url").join(labels, "page_id")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, by a model trained on labelled documents."""
    documents = _table(spark, tables_dir, "documents")
    model = train_quality_model(documents, _table(spark, tables_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, by a model trained on labelled documents."""
    documents = _table(spark, tables_dir, "documents")
    model = train_toxicity_model(documents, _table(spark, tables_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document, or piece of a long one, in sequences of 4096 tokens."""
    documents = _table(spark, tables_dir, "documents")
    return packed_documents(BpeCodec(spark, word_tokenizer()).encode(documents))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents, one row per notice."""
    return license_notices(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector after five rounds around 40 centroids, with inertia and centroid digest."""
    vectors = integer_vectors(_table(spark, tables_dir, "embeddings"), dimensions=64, scale=256)
    found = cluster_vectors(vectors, F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256), n_clusters=40, rounds=5)
    members = write_and_read(found.members, "clusters")
    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    clusters = spark.createDataFrame([(i, n, sum(inertia.values()), digests[i]) for i, n in inertia.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def repeated_text_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and what is left: a digest of its bytes, and the text.

    In the text, a character that a cut leaves incomplete is replaced by U+FFFD.
    """
    return without_repeats(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def manifest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether it exposes a changed copy of the document.

    The copy of every third document, by checksum of its id, has its text in lower case.
    """
    documents = _table(spark, tables_dir, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf_digest(*values, lowered))
    proofs = merkle_manifest(documents, leaf_digest(*values, F.col("text")), keep={"changed": changed})
    folded = fold_witness(F.coalesce("changed", "leaf"), F.col("witness"))
    return proofs.select("doc_id", "leaf", "subroot", "root", witness_digest(F.col("witness")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
