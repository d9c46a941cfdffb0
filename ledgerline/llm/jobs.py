"""One function per corpus job, taking a session and the folder of corpus tables.

``documents`` has doc_id, text, lang, source and n_chars; ``benchmark`` has item_id
and text; ``labels`` has doc_id, quality and toxic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import alignment, clustering, decontamination, fingerprints, languages, likelihood, lines, packing, passages, sharding, similarity, toxicity, vectors
from ledgerline.session import Workspace


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document, by the checksum of its id's digits."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(_table(spark, tables_dir, "documents")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontamination.benchmark_overlap(_table(spark, tables_dir, "documents"),
                                              _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    model = languages.fit(documents.where(fold(5) != 0))
    found = languages.language_of(model, spark)
    return (documents.select("doc_id", (fold(5) == 0).alias("held_out"), found("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probably each document is toxic, learned from four fifths of the labels."""
    documents = _table(spark, tables_dir, "documents")
    seen = fold(5) != 0
    model = toxicity.fit(documents.where(seen), _table(spark, tables_dir, "labels").where(seen))
    return (documents.select("doc_id", (~seen).alias("held_out"), toxicity.toxicity_of(model, spark)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with equal texts in one shard."""
    return sharding.assign_shards(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of each document and of an edited version, and how alike they are."""
    return fingerprints.compare_with_edit(_table(spark, tables_dir, "documents"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is to a language model learned from six sevenths of them."""
    found = likelihood.score_documents(_table(spark, tables_dir, "documents"), fold(7) != 2, topic="lang")
    return found.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similarity.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that come earlier in the corpus."""
    return lines.repeated_lines(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the rest."""
    return passages.without_repeats(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual their pairs are."""
    found = alignment.alignments(_table(spark, tables_dir, "documents"))
    links = Workspace(spark, "token_alignment").keep(
        found.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))).drop("groups"))
    return alignment.score_links(links.withColumn("n_groups", F.size("a").cast("long")).withColumn("n_links", F.col("n_groups")))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding, its distance from the centroid, and how tight the clusters are."""
    whole = clustering.whole_vectors(_table(spark, tables_dir, "embeddings"))
    found = clustering.cluster(whole, F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256))
    clusters = spark.createDataFrame([(k, n, sum(found.inertia.values()), clustering.digest(found.centroids[k]))
                                      for k, n in found.inertia.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicates each embedding has within its label, and the group it belongs to."""
    return vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))
