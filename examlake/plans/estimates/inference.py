"""Statistical inference: stratified sampling, confidence intervals and nonresponse weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.raking import rake
from examlake.operators.sampling import bootstrap_means, stratified_sample
from examlake.plans.records import (
    filter_complete_records,
    is_complete,
    total_score,
    filter_with_essay_score,
    with_report_state,
)
from examlake.schema import SCORE_COLUMNS
from examlake.sources.dataset import read_year

SAMPLE_STRATA = ("sg_uf_prova", "tp_escola")
SAMPLE_COLUMNS = (*SAMPLE_STRATA, "nu_inscricao", "tp_sexo", "nu_nota_redacao")
RAKING_MARGINS = ("sg_uf_prova", "tp_faixa_etaria", "q006")
MIN_BOOTSTRAP_CANDIDATES = 30


def draw_research_sample(
    records: DataFrame, sampling_interval: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a deterministic, weighted sample stratified by state and school type."""
    return stratified_sample(
        records.select(*SAMPLE_COLUMNS), SAMPLE_STRATA, sampling_interval, seed
    )


def state_mean_intervals(
    records: DataFrame,
    num_resamples: int = 400,
    confidence_level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute the mean overall score and bootstrap CI for states with enough complete records."""
    overall_score = (total_score() / len(SCORE_COLUMNS)).alias("overall")
    scores = with_report_state(filter_complete_records(records)).select(
        "uf_prova", overall_score
    )
    return (
        bootstrap_means(
            scores, "uf_prova", "overall", num_resamples, confidence_level, seed
        )
        .withColumnsRenamed({"rows": "candidates", "mean": "mean_score"})
        .filter(F.col("candidates") >= MIN_BOOTSTRAP_CANDIDATES)
    )


def compute_nonresponse_weights(
    records: DataFrame, num_iterations: int = 20
) -> DataFrame:
    """Rake complete records to the population margins for state, age band and income."""
    cells = records.groupBy(*RAKING_MARGINS).agg(
        F.count("*").alias("population"), F.count_if(is_complete()).alias("observed")
    )
    raked = rake(cells, RAKING_MARGINS, num_iterations)
    return raked.select(
        *RAKING_MARGINS, F.col("observed").alias("complete_rows"), "weight"
    )


def stratified_candidate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted 5% sample of the candidates who have an essay score."""
    return draw_research_sample(filter_with_essay_score(read_year(spark, data_dir)))


def state_mean_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for comparing mean scores across states."""
    return state_mean_intervals(read_year(spark, data_dir))


def absence_raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight candidates with complete scores to represent all registered candidates."""
    return compute_nonresponse_weights(read_year(spark, data_dir))
