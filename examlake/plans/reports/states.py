"""State-level comparisons across years, school types, essay competencies and subjects."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.exact import decimal_total
from examlake.functions.logic import all_of
from examlake.functions.parsing import is_score
from examlake.plans.records import (
    aggregate_by_subject,
    filter_complete_records,
    overall_score,
    with_numeric_scores,
    with_report_state,
)
from examlake.schema import (
    COMPETENCY_COLUMNS,
    CURRENT_YEAR,
    MAX_SCORE,
    PREVIOUS_YEAR,
    PRIVATE_SCHOOL,
    PUBLIC_SCHOOL,
    SUBJECTS,
)
from examlake.sources.dataset import read_all_years, read_year

_ESSAY_GRADED_STATUS = "1"


def compare_years(
    records: DataFrame, old_year: int = PREVIOUS_YEAR, new_year: int = CURRENT_YEAR
) -> DataFrame:
    """Compare complete record counts and mean scores of two file years, per state and subject."""

    def build_aggregates(score: Column) -> list[Column]:
        scores = {
            year: F.when(F.col("file_year") == year, score)
            for year in (old_year, new_year)
        }
        return [
            *(F.count(scores[year]).alias(f"candidates_{year}") for year in scores),
            *(F.avg(scores[year]).alias(f"mean_{year}") for year in scores),
            (F.avg(scores[new_year]) - F.avg(scores[old_year])).alias("mean_change"),
        ]

    complete_records = with_report_state(filter_complete_records(records))
    return aggregate_by_subject(complete_records, ["uf_prova"], build_aggregates)


def decompose_score_change(
    records: DataFrame,
    group: str,
    old_year: int = PREVIOUS_YEAR,
    new_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Decompose the overall score change for each state with complete records in both years.

    `score_effect` is the change within each value of `group`, weighted by that value's average
    share across the two years. `mix_effect` is the remainder, caused by shifts in those shares.
    """
    old, new = (
        F.when(F.col("file_year") == year, F.col("overall"))
        for year in (old_year, new_year)
    )
    group_stats = (
        with_report_state(filter_complete_records(records))
        .withColumn("overall", overall_score())
        .groupBy("uf_prova", group)
        .agg(
            F.count(old).alias("old_rows"),
            F.count(new).alias("new_rows"),
            F.avg(old).alias("old_mean"),
            F.avg(new).alias("new_mean"),
            F.zeroifnull(F.avg(new) - F.avg(old)).alias("rise"),
        )
    )

    def weighted_mean(value_col: str, weight_col: str) -> Column:
        return F.try_divide(
            F.sum(F.col(value_col) * F.col(weight_col)), F.sum(weight_col)
        )

    mean_change = weighted_mean("new_mean", "new_rows") - weighted_mean(
        "old_mean", "old_rows"
    )
    score_effect = (
        weighted_mean("rise", "old_rows") + weighted_mean("rise", "new_rows")
    ) / 2
    decomposition = group_stats.groupBy("uf_prova").agg(
        mean_change.alias("mean_change"),
        score_effect.alias("score_effect"),
        (mean_change - score_effect).alias("mix_effect"),
    )
    return decomposition.filter(F.col("mean_change").isNotNull())


def compare_school_types(records: DataFrame) -> DataFrame:
    """Compute the private-minus-public score gap and its standard error, per state and subject."""
    school_type = F.col("tp_escola")

    def variance_of_mean(scores: Column) -> Column:
        return F.try_divide(F.var_samp(scores), F.count(scores))

    def build_aggregates(score: Column) -> list[Column]:
        public = F.when(school_type == PUBLIC_SCHOOL, score)
        private = F.when(school_type == PRIVATE_SCHOOL, score)
        return [
            F.count(public).alias("public_count"),
            F.count(private).alias("private_count"),
            F.avg(public).alias("public_mean"),
            F.avg(private).alias("private_mean"),
            (F.avg(private) - F.avg(public)).alias("gap"),
            F.sqrt(variance_of_mean(public) + variance_of_mean(private)).alias(
                "gap_error"
            ),
        ]

    pupils = filter_complete_records(
        records.filter(school_type.isin(PUBLIC_SCHOOL, PRIVATE_SCHOOL))
    )
    return aggregate_by_subject(
        with_report_state(pupils), ["uf_prova"], build_aggregates
    )


def profile_essays(records: DataFrame) -> DataFrame:
    """Report zero and full-mark counts, competency means and the weakest competency per state."""
    is_graded = (F.col("tp_status_redacao") == _ESSAY_GRADED_STATUS) & all_of(
        map(is_score, COMPETENCY_COLUMNS)
    )
    graded_flag = F.col("is_marked")
    essays = (
        with_report_state(records)
        .filter(is_score("nu_nota_redacao"))
        .withColumn("is_marked", is_graded)
        .withColumn("score", F.col("nu_nota_redacao").try_cast("double"))
        .withColumns(
            {
                name: F.when(graded_flag, F.col(name).try_cast("double"))
                for name in COMPETENCY_COLUMNS
            }
        )
    )
    # Sum as decimals so that equal means compare equal and ties are broken deterministically.
    means = {
        f"mean_comp{number}": F.coalesce(
            F.try_divide(decimal_total(F.col(name)).cast("double"), F.count(name)),
            F.avg(name),
        )
        for number, name in enumerate(COMPETENCY_COLUMNS, 1)
    }
    profile = essays.groupBy("uf_prova").agg(
        F.count("*").alias("essays"),
        F.count_if(F.col("score") == 0).alias("zero_essays"),
        F.count_if(F.col("score") == MAX_SCORE).alias("full_marks"),
        F.count_if(graded_flag).alias("marked_essays"),
        *(mean.alias(name) for name, mean in means.items()),
    )
    weakest_competency = F.array_position(F.array(*means), F.least(*means))
    return profile.withColumn("weakest_comp", weakest_competency.cast("int"))


def correlate_subjects(records: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per state and subject pair over records with both scores."""
    pairs = list(combinations(sorted(SUBJECTS), 2))

    def pair_scores(subject_a: str, subject_b: str) -> Column:
        a = F.col(f"nu_nota_{subject_a}")
        b = F.col(f"nu_nota_{subject_b}")
        return F.struct(
            F.when(b.isNotNull(), a).alias("a"), F.when(a.isNotNull(), b).alias("b")
        )

    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    first_subjects, second_subjects = map(list, zip(*pairs))
    return (
        with_report_state(with_numeric_scores(records))
        .select(
            "uf_prova", F.posexplode(F.array(*(pair_scores(*pair) for pair in pairs)))
        )
        .select("uf_prova", "pos", "col.*")
        .groupBy("uf_prova", "pos")
        .agg(
            F.get(F.lit(first_subjects), "pos").alias("subject_a"),
            F.get(F.lit(second_subjects), "pos").alias("subject_b"),
            F.count("a").alias("pair_count"),
            F.when(
                has_variance, F.least(F.greatest(pearson, F.lit(-1)), F.lit(1))
            ).alias("correlation"),
        )
        .drop("pos")
    )


def state_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean scores year over year for each state and subject."""
    return compare_years(read_all_years(spark, data_dir))


def state_change_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each state's mean score change into within-income-band and income mix effects."""
    return decompose_score_change(read_all_years(spark, data_dir), group="q006")


def school_type_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the score gap between private and public schools in each state and subject."""
    return compare_school_types(read_year(spark, data_dir))


def essay_competency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break essay results down by state and competency."""
    return profile_essays(read_year(spark, data_dir))


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of subjects within each state."""
    return correlate_subjects(read_year(spark, data_dir))
