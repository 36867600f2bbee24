"""Corpus jobs over the tables of one folder, each with the parameters used in production.

Every function takes the session and a folder that holds documents, labels, benchmark, pages and
embeddings as Parquet, and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from svcpulse.llm.decontamination import find_leaks
from svcpulse.llm.fluency import fluency, train_fluency
from svcpulse.llm.html_text import main_text
from svcpulse.llm.infilling import infilled, restored
from svcpulse.llm.language import predicted_language, train_language_model
from svcpulse.llm.manifest import folded, leaf_digest, proof_digest, with_proofs
from svcpulse.llm.mixing import Mix, mixed
from svcpulse.llm.near_duplicates import near_duplicates
from svcpulse.llm.nearest import nearest
from svcpulse.llm.repeated_lines import repeated_lines
from svcpulse.llm.sharding import with_shard
from svcpulse.llm.toxicity import ToxicityModel, toxicity, train_toxicity_model

SHARDS = [f"shard-{number:03}" for number in range(64)]
MIX = Mix(most_passes=2.0)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def fold(key: str, folds: int) -> Column:
    """A document's fold, from a checksum of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document: doc_id, shard."""
    return with_shard(read(spark, root, "documents").select("doc_id", "source", "n_chars"),
                      SHARDS).select("doc_id", "shard")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from two of three folds."""
    documents = read(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = train_language_model(documents.where(fold("doc_id", 3) != 1))
    return documents.select("doc_id", held_out.alias("held_out"), predicted_language(
        model, F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents mixed by temperature, no source more than twice as often as another."""
    return mixed(read(spark, root, "documents"), MIX).select("doc_id", "source", "pass", "place")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the edits between them."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 85 % of their five-word shingles."""
    return near_duplicates(read(spark, root, "documents"), percent=85)


def learned_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model that never saw the labels of one fold in five."""
    return train_toxicity_model(documents, labels.where(fold("doc_id", 5) != 0))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the character offsets of toxic spans."""
    documents = read(spark, root, "documents")
    model = learned_toxicity(documents, read(spark, root, "labels"))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return documents.select("doc_id", held_out.alias("held_out"), toxicity(
        model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document that repeat an earlier line, exactly or within two edits."""
    return repeated_lines(read(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches, by inner product, of every twentieth vector."""
    return nearest(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read(spark, root, "pages"))


def infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its cuts, and digests of the example and of
    the text restored from it."""
    rows = read(spark, root, "documents").select("doc_id", infilled(
        F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return rows.select(
        "doc_id", "n", "form", F.col("low").alias("prefix_chars"),
        (F.col("high") - F.col("low")).alias("middle_chars"), digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Digests and inclusion proofs of every document, and what its proof says after tampering:
    one document in three has its capitals made small."""
    documents = read(spark, root, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    small = F.translate("text", capitals, capitals.lower())
    rows = documents.select(
        "doc_id", "lang", leaf_digest(*fields, F.col("text")).alias("digest"),
        F.when(fold("doc_id", 3) == 0, leaf_digest(*fields, small)).alias("tampered"))
    proven = with_proofs(rows, "lang", "doc_id").withColumn(
        "folded", folded(F.coalesce("tampered", "digest"), F.col("path")))
    shown = {"leaf": "digest", "subroot": "subroot", "root": "root"}
    return proven.select(
        "doc_id", *[F.lower(F.hex(held)).alias(name) for name, held in shown.items()],
        proof_digest(F.col("path")).alias("proof_sha256"),
        F.lower(F.hex("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def document_fluency(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model that learned from nine folds of ten."""
    documents = read(spark, root, "documents")
    learned = train_fluency(documents.where(fold("doc_id", 10) != 0))
    scored = fluency(documents, learned)
    held_out = F.coalesce(fold("doc_id", 10) == 0, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, *scored.columns[1:])
