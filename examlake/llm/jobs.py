"""Per-document reports, each running one operator over a directory of source tables.

Large outputs, such as id arrays and remaining text, are hashed so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.bpe import encode_documents
from examlake.llm.corpus import in_fold, read_table, select_texts
from examlake.llm.decontamination import find_contamination
from examlake.llm.exact_dedup import exact_duplicates
from examlake.llm.language_id import identify_languages, train_language_model
from examlake.llm.language_model import score_documents
from examlake.llm.near_dedup import near_duplicates
from examlake.llm.personal_data import PII_TYPES
from examlake.llm.sanitisation import sanitise
from examlake.llm.spans import total_length
from examlake.llm.substring_dedup import remove_repeats
from examlake.llm.token_counts import count_tokens
from examlake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.5

# (index of the fold held out from training, number of folds)
CLASSIFIER_HOLDOUT = (0, 5)
LANGUAGE_MODEL_HOLDOUT = (2, 7)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by five-word shingles at a 75% similarity threshold."""
    return near_duplicates(read_table(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans of PII and of words from which it could be inferred."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return sanitise(read_table(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in PII_TYPES),
        F.sha2(format_spans(filter_spans(*PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by ten-word benchmark windows."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _array_digest("item_ids").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str = WORD_TOKENIZER
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context window."""
    return count_tokens(read_table(spark, data_dir), tokenizer_file).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a hidden Markov model trained on six of seven folds."""
    held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    scores = score_documents(read_table(spark, data_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str = BYTE_TOKENIZER
) -> DataFrame:
    """Encode each document to token ids and decode them back to text."""
    return encode_documents(
        read_table(spark, data_dir), tokenizer_file, round_trip=True
    ).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        _array_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report the bytes removed per document."""
    return remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_length("spans").alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on four of five folds."""
    return score_toxicity(
        read_table(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        in_fold(*CLASSIFIER_HOLDOUT).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    docs = read_table(spark, data_dir)
    digests = select_texts(docs).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256")
    )
    return exact_duplicates(docs).join(digests.hint("merge"), "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(*CLASSIFIER_HOLDOUT)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


REPORTS = (
    near_duplicate_groups,
    personal_data_spans,
    benchmark_contamination,
    document_token_counts,
    language_model_scores,
    token_round_trip,
    repeated_passages,
    toxicity_scores,
    exact_duplicate_groups,
    document_languages,
)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*CLASSIFIER_HOLDOUT))
    return train_toxicity_model(read_table(spark, data_dir), labels)


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("long")


def _array_digest(column: str) -> Column:
    return F.sha2(F.array_join(F.col(column).cast("array<string>"), ","), 256)
