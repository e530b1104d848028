"""Read corpus tables and normalise documents to the schema shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.skew import lookup_join, anti_join
from examlake.sources.dataset import get_source_path
from examlake.sources.scratch import materialize


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `benchmark` or `labels` table from `data_dir`."""
    return spark.read.parquet(get_source_path(data_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for membership in `fold`, assigned by hashing `doc_id` alone."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep the row with the greatest text for each id.

    Duplicate detection shuffles only the ids. Full rows are shuffled only for duplicate ids.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize(duplicate_ids)
    sort_key = F.struct(F.col("row.text"), F.to_json("row"))
    deduplicated = (
        lookup_join(_pack_into_struct(docs), duplicate_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return exclude_documents(docs, duplicate_ids).union(deduplicated.select("row.*"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on `doc_id`, preserving all columns."""
    return anti_join(
        _pack_into_struct(docs), materialize(excluded.select("doc_id"))
    ).select("row.*")


def select_texts(docs: DataFrame, **more: Column) -> DataFrame:
    """Select a deduplicated `doc_id`, a non-null `text` and any extra columns in `more`."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    columns = {"doc_id": F.col("doc_id").cast("long"), "text": text, **more}
    return deduplicate_by_doc_id(
        docs.select(*(c.alias(name) for name, c in columns.items()))
    )


def select_utf8_texts(docs: DataFrame, **more: Column) -> DataFrame:
    """Apply `select_texts` and replace invalid UTF-8 sequences with U+FFFD."""
    return select_texts(docs, **more).withColumn("text", F.make_valid_utf8("text"))


def _pack_into_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with temporary columns."""
    return docs.select("doc_id", F.struct("*").alias("row"))
