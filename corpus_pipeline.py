"""Pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also contains the
``labels`` and ``benchmark`` tables. All stages except the last filter rows and preserve the input schema,
so their internal columns cannot conflict with input columns. Every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillfold.llm.decontamination import drop_contaminated
from tillfold.llm.languages import fit_languages
from tillfold.llm.packing import pack_documents
from tillfold.llm.plans import MIN_QUALITY, read_corpus_table
from tillfold.llm.quality import co_train
from tillfold.llm.rows import filter_by_annotation
from tillfold.llm.simhash import drop_near_duplicates
from tillfold.llm.tokenizer import Tokenizer
from tillfold.session import resolve_output_dir, session_builder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the co-trained classifier's score. Without labels, only null and blank texts are dropped."""
    model = co_train(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_annotation(docs, model.score, f"quality_score >= {MIN_QUALITY}")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or match none of the languages declared in the corpus."""
    return filter_by_annotation(docs, fit_languages(docs).identify, "NOT rejected")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ``doc_id``. Null IDs are dropped."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence, including empty and duplicate documents."""
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the stages to ``documents``. Each result is saved under the stage's name and read back."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, run_stage in STAGES:
        result = run_stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    args = parser.parse_args()
    run_pipeline(session_builder().getOrCreate(), args.data_dir, args.output_dir)
