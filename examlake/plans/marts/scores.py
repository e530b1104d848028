"""Individual and state mean scores for candidates who took every test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.labels import AGE_BAND_LABELS, recode
from examlake.operators.aggregates import mean_by
from examlake.plans.layers.gold import get_current_gold
from examlake.plans.records import filter_complete_records
from examlake.schema import REPORT_MEAN_NAMES, REPORT_SCORE_NAMES, SCORE_COLUMNS
from examlake.sources.dataset import read_year
from examlake.sources.lake import Lake


def extract_complete_scores(gold: DataFrame) -> DataFrame:
    """Select gold rows with a registration number and all five scores, using reporting names."""
    return filter_complete_records(gold, "inscricao").select(
        "inscricao",
        *(
            F.col(score).alias(name)
            for score, name in zip(SCORE_COLUMNS, REPORT_SCORE_NAMES)
        ),
        recode("faixa_etaria", AGE_BAND_LABELS).alias("faixa_etaria"),
        F.col("sg_uf_prova").alias("uf_prova"),
    )


def mean_scores_by_state(gold: DataFrame) -> DataFrame:
    """Average the five scores by state over complete records only, rounding to two decimals."""
    mean_aliases = dict(zip(REPORT_SCORE_NAMES, REPORT_MEAN_NAMES))
    return mean_by(extract_complete_scores(gold), ["uf_prova"], mean_aliases)


def complete_scores_extract(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return numeric scores and a labelled age band for every candidate with all five scores."""
    return extract_complete_scores(get_current_gold(read_year(spark, data_dir), lake))
