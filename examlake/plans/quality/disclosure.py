"""Re-identification risk metrics and k-anonymisation of records for public release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.aggregates import count_by, roll_up_small_cells
from examlake.operators.skew import repeat_rows
from examlake.plans.marts.counts import MIN_PUBLISHED_CELL_SIZE
from examlake.plans.records import overall_score, with_numeric_scores, with_report_state
from examlake.schema import MAX_SCORE, SCORE_COLUMNS, SUBJECTS
from examlake.sources.dataset import read_all_years, read_year

# Attributes that a neighbour or classmate would know about a candidate.
QUASI_IDENTIFIERS = (
    "co_municipio_prova",
    "co_escola",
    "tp_faixa_etaria",
    "tp_sexo",
    "tp_cor_raca",
)

SCORE_BAND_WIDTH = 100

_RELEASED_QUASI_IDENTIFIERS = (
    "sg_uf_prova",
    *(name for name in QUASI_IDENTIFIERS if name != "co_escola"),
)
_SUBJECT_BANDS = tuple(f"band_{subject}" for subject in SUBJECTS)
# Additional columns suppressed at each detail level, from finest to coarsest.
_SUPPRESSED_COLUMNS_BY_LEVEL = {
    "city": (),
    "subjects": ("co_municipio_prova", "tp_faixa_etaria", "tp_cor_raca"),
    "state": _SUBJECT_BANDS,
    "nation": ("sg_uf_prova", "tp_sexo"),
    "none": ("band_overall",),
}


def measure_reidentification_risk(
    records: DataFrame,
    quasi_identifiers: Sequence[str] = QUASI_IDENTIFIERS,
    safe_size: int = MIN_PUBLISHED_CELL_SIZE,
) -> DataFrame:
    """Count records with unique or rare quasi-identifier combinations, per file year and state.

    A combination is rare if fewer than `safe_size` records share it. `guess_rate` is the
    probability that an attacker who knows a random candidate's quasi-identifiers re-identifies
    them by picking one of the matching records.
    """
    group_size = F.col("size")
    return (
        count_by(
            with_report_state(records),
            ["file_year", "uf_prova", *quasi_identifiers],
            "size",
        )
        .groupBy("file_year", "uf_prova")
        .agg(
            F.sum(group_size).alias("records"),
            F.count_if(group_size == 1).alias("unique_records"),
            F.sum(F.when(group_size < safe_size, group_size).otherwise(0)).alias(
                "exposed_records"
            ),
            (F.count("*") / F.sum(group_size)).alias("guess_rate"),
        )
    )


def anonymise(
    records: DataFrame, safe_size: int = MIN_PUBLISHED_CELL_SIZE
) -> DataFrame:
    """Return one row per record, k-anonymised across all columns with k = `safe_size`.

    Scores are also identifying, so they are generalised to the lower bound of their band and, when
    rare, suppressed like the quasi-identifiers. Records in undersized groups roll up to the next
    `detail_level`; any left at the last level are fully suppressed. Rows are regenerated from the
    group counts and sorted, so the output does not leak the source row order.
    """
    scores = dict(
        zip(_SUBJECT_BANDS, map(F.col, SCORE_COLUMNS)), band_overall=overall_score()
    )
    banded = with_numeric_scores(records).select(
        *_RELEASED_QUASI_IDENTIFIERS,
        *(_score_band(score).alias(name) for name, score in scores.items()),
    )
    groups = roll_up_small_cells(
        banded, banded.columns, _SUPPRESSED_COLUMNS_BY_LEVEL, safe_size, "detail_level"
    )
    return repeat_rows(groups, "total").sortWithinPartitions(
        "detail_level", *banded.columns
    )


def _score_band(score: Column) -> Column:
    max_band = MAX_SCORE - SCORE_BAND_WIDTH
    clamped = F.when(score < 0, 0).when(score > max_band, max_band).otherwise(score)
    return (F.floor(clamped / SCORE_BAND_WIDTH) * SCORE_BAND_WIDTH).cast("int")


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure re-identification risk from location and demographics ahead of a release."""
    return measure_reidentification_risk(read_all_years(spark, data_dir))


def public_microdata_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymise all records for public release using k-anonymity with k = 10."""
    return anonymise(read_year(spark, data_dir))
