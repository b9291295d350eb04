"""Apply the corpus operators, with production settings, to the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.llm.decontamination import find_leaks
from tillfold.llm.languages import fit_languages
from tillfold.llm.licenses import scan_licenses
from tillfold.llm.metric_tree import build_forest, quantise, top_k
from tillfold.llm.packing import pack_documents
from tillfold.llm.pseudo_likelihood import fit_masked_model
from tillfold.llm.quality import co_train
from tillfold.llm.sharding import write_shards
from tillfold.llm.simhash import near_duplicates
from tillfold.llm.tokenizer import Tokenizer
from tillfold.session import resolve_output_dir
from tillfold.sources.tables import table_path

MIN_QUALITY = 0.5
SHARD_BYTES = 16 * 2**20

# Brute-force DuckDB SQL equivalent of nearest_vectors.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document that contains a benchmark item, with the item and the match evidence."""
    return find_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and its near-duplicate cluster."""
    components = near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding self-matches."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"), scale=1024)
    return top_k(build_forest(vectors), vectors.filter("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About 20% are ``held_out`` from training to measure accuracy."""
    is_held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_held_out)
    predictions = fit_languages(docs.filter("NOT held_out")).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as size-limited shards and return each document's shard assignment."""
    shard_dir = f"{resolve_output_dir(spark, output_dir)}/shards"
    shards = write_shards(read_corpus_table(spark, data_dir), shard_dir, SHARD_BYTES)
    return shards.select("doc_id", "shard", "shard_bytes", "oversized")


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked language model trained on the full corpus."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return fit_masked_model(docs).score(docs).drop("text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, if any."""
    return scan_licenses(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's content, metadata and combined quality scores, with a ``keep`` flag."""
    docs = read_corpus_table(spark, data_dir)
    scored = co_train(docs, read_corpus_table(spark, data_dir, "labels")).score(docs)
    meets_threshold = F.col("quality_score") >= MIN_QUALITY
    return scored.select(
        "doc_id",
        "content_score",
        "metadata_score",
        "quality_score",
        meets_threshold.alias("keep"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_documents(read_corpus_table(spark, data_dir), Tokenizer.load(rank_file))
