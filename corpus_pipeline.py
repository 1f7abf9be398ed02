"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic documents, then low-quality ones, then near-duplicates, and tokenizes and packs
the rest. Each stage fits any model it needs on its own input. Its output is materialized as
Parquet and read by the next stage, so earlier stages are never recomputed.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clickrank.llm.near_duplicates import drop_near_duplicates
from clickrank.llm.packing import pack_documents
from clickrank.llm.quality_classifier import fit_quality_model, compute_text_statistics
from clickrank.llm.queries import SEVERITY_STEPS, read_table, word_tokenizer
from clickrank.llm.toxicity import fit_toxicity_model
from clickrank.runtime.scratch import cleaning_up, new_temporary_path
from clickrank.runtime.session import start_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose median toxicity grade is 0."""
    labels = read_table(spark, sf_dir, "labels")
    return fit_toxicity_model(
        docs, labels, severity_steps=SEVERITY_STEPS
    ).keep_harmless(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose predicted probability of good quality is at least 0.5."""
    labels = read_table(spark, sf_dir, "labels")
    return fit_quality_model(compute_text_statistics(docs), labels).keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens; return the chunks with token ids."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("near_dedup", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which also contains ``labels``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_temporary_path(spark, name)
        with cleaning_up():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="unused path for the packed pieces")
    options = parser.parse_args()
    run(start_session("corpus-pipeline"), options.tables).write.parquet(options.output)
