"""Filters and transformations of exam records shared by most jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions.exact import sum_columns, exact_sum
from examlake.functions.logic import all_of
from examlake.functions.parsing import is_score, parse_score
from examlake.operators.cleaning import drop_incomplete
from examlake.schema import SCORE_COLUMNS, SUBJECTS


def filter_with_essay_score(records: DataFrame) -> DataFrame:
    """Keep records with any essay score, even a malformed one. Silver and gold use this filter."""
    return drop_incomplete(records, ["nu_nota_redacao"])


def with_numeric_scores(
    records: DataFrame, columns: Sequence[str] = SCORE_COLUMNS
) -> DataFrame:
    """Parse the score columns as numbers. Malformed values become null."""
    return records.withColumns({name: parse_score(name) for name in columns})


def is_complete(registration_col: str = "nu_inscricao") -> Column:
    """Check whether a raw record has a registration number and all five scores."""
    return F.col(registration_col).isNotNull() & all_of(map(is_score, SCORE_COLUMNS))


def filter_complete_records(
    records: DataFrame, registration_col: str = "nu_inscricao"
) -> DataFrame:
    """Keep records with a registration number and all five scores, casting the scores to double."""
    numeric_scores = {name: F.col(name).try_cast("double") for name in SCORE_COLUMNS}
    return records.filter(is_complete(registration_col)).withColumns(numeric_scores)


def total_score() -> Column:
    """Return the exact sum of a complete record's five scores."""
    return exact_sum([F.col(name) for name in SCORE_COLUMNS])


def overall_score() -> Column:
    """Return the mean of a complete record's five scores."""
    return sum_columns(map(F.col, SCORE_COLUMNS)) / len(SCORE_COLUMNS)


def unpivot_subject_scores(records: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot raw records to one row per parseable score, with `id_cols`, `subject` and `score`."""
    renamed = records.withColumnsRenamed(dict(zip(SCORE_COLUMNS, SUBJECTS)))
    scores = renamed.unpivot(list(id_cols), list(SUBJECTS), "subject", "score").filter(
        is_score("score")
    )
    return scores.withColumn("score", F.col("score").try_cast("double"))


def aggregate_by_subject(
    records: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Aggregate each subject's numeric score, returning one row per group and `subject`.

    `agg_fn` builds the aliased aggregates for a score column. Subjects are aggregated in wide
    format, so only the results are unpivoted.
    """
    wide_df = records.groupBy(*keys).agg(
        *(
            F.struct(*agg_fn(F.col(name))).alias(subject)
            for subject, name in zip(SUBJECTS, SCORE_COLUMNS)
        )
    )
    long_df = wide_df.unpivot(list(keys), list(SUBJECTS), "subject", "results")
    return long_df.select(*keys, "subject", "results.*")


def with_report_state(records: DataFrame) -> DataFrame:
    """Rename the exam state column to `uf_prova`, the name used in reports."""
    return records.withColumnRenamed("sg_uf_prova", "uf_prova")
