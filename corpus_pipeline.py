"""Corpus pipeline: filter toxic, duplicate and contaminated documents, then tokenize the rest.

Each stage takes the session, the previous stage's output, and the source table directory. Every
stage treats null text as empty, drops rows with a null `doc_id`, deduplicates on `doc_id` by
keeping the maximum text, and returns no rows for empty input. The filter stages pass all other
columns through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.bpe import encode_documents
from examlake.llm.corpus import deduplicate_by_doc_id, read_table, exclude_documents
from examlake.llm.decontamination import find_contamination
from examlake.llm.exact_dedup import exact_duplicates
from examlake.llm.jobs import BYTE_TOKENIZER, TOXICITY_THRESHOLD, toxicity_model
from examlake.llm.near_dedup import near_duplicates
from examlake.llm.toxicity import score_toxicity
from examlake.sources.scratch import materialize_and_clean_up


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `sf_dir` labels. Keep texts with no words."""
    scores = score_toxicity(docs, toxicity_model(spark, sf_dir))
    return exclude_documents(
        deduplicate_by_doc_id(docs), scores.filter(F.col("score") >= TOXICITY_THRESHOLD)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, including empty ones, keeping the largest `doc_id`."""
    return exclude_documents(
        deduplicate_by_doc_id(docs), exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate cluster, and all texts with no words."""
    return exclude_documents(
        deduplicate_by_doc_id(docs), near_duplicates(docs).filter("NOT kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(
        deduplicate_by_doc_id(docs), contamination.filter("n_hit > 0")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into `doc_id`, `n_tokens`, `ids` and the SHA-256 of the decoded text."""
    return encode_documents(docs, BYTE_TOKENIZER, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet.

    Once a stage's output is written, the previous output and the stage's temporary tables are
    deleted, so the shared directory never holds more than two versions of the corpus.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir)
        *upstream, (_, stage) = stages
        return materialize_and_clean_up(
            lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
