"""Labelling coded columns from the data dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.logic import count_true
from examlake.operators.skew import lookup_join
from examlake.plans.layers.gold import build_gold_rows
from examlake.sources.dataset import read_source, read_year

DICTIONARY_FIELDS = (
    "tp_sexo",
    "tp_cor_raca",
    "tp_st_conclusao",
    "tp_status_redacao",
    "q002",
    "q006",
    "q025",
)


def label_fields(
    df: DataFrame, code_labels: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Replace each field's codes with their labels.

    Values without a label are left unchanged and counted in the row's `unlabelled` column.
    """
    labels = {field: F.col(f"_label_{field}") for field in fields}
    unlabelled_count = count_true(
        F.col(field).isNotNull() & labels[field].isNull() for field in fields
    )
    labelled_columns = {
        field: F.coalesce(label, field) for field, label in labels.items()
    }
    return (
        _attach_labels(df, code_labels, fields)
        .withColumns({**labelled_columns, "unlabelled": unlabelled_count})
        .select(*df.columns, "unlabelled")
    )


def _attach_labels(
    df: DataFrame, code_labels: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add a `_label_<field>` column for each field."""
    for field in fields:
        field_labels = code_labels.filter(F.col("field_name") == field).select(
            "code", "code_label"
        )
        df = lookup_join(df, field_labels.toDF(field, f"_label_{field}"), [field])
    return df


def dictionary_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows with the codes of seven columns replaced by their dictionary labels."""
    coded_rows = build_gold_rows(read_year(spark, data_dir)).select(
        "inscricao", *DICTIONARY_FIELDS
    )
    return label_fields(
        coded_rows, read_source(spark, data_dir, "code_labels"), DICTIONARY_FIELDS
    )
