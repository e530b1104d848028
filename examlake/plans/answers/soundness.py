"""Exam quality checks: booklet reliability, item fairness by sex and published score outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.parsing import is_score, parse_score
from examlake.plans.answers.marking import count_responses, grade_sheets
from examlake.plans.distributions.quantiles import find_extreme_outliers
from examlake.sources.dataset import read_source, read_year
from examlake.sources.scratch import materialize


def measure_reliability(records: DataFrame, booklet_keys: DataFrame) -> DataFrame:
    """Compute each booklet's sheet count, question count, mean raw score and `reliability`.

    Reliability uses Kuder-Richardson Formula 20 (KR-20), which estimates the proportion of raw
    score variance not due to measurement error. It is null if the variance is zero.
    """
    responses = F.col("responses")
    score = F.col("right_count")
    question_stats = (
        count_responses(records, booklet_keys)
        .groupBy("co_prova_mt", "pos")
        .agg(
            F.sum(responses).alias("sheets"),
            (F.sum("right") / F.sum(responses)).alias("right_share"),
            (F.sum(responses * score) / F.sum(responses)).alias("mean"),
            (F.sum(responses * score * score) / F.sum(responses)).alias("mean_square"),
        )
    )
    question_count = F.count("*")
    correct_rate = F.col("right_share")
    variance = F.max(F.col("mean_square") - F.col("mean") * F.col("mean"))
    consistency = 1 - F.try_divide(F.sum(correct_rate * (1 - correct_rate)), variance)
    return question_stats.groupBy("co_prova_mt").agg(
        F.max("sheets").alias("sheets"),
        question_count.alias("questions"),
        F.max("mean").alias("mean_right"),
        F.try_divide(question_count * consistency, question_count - 1).alias(
            "reliability"
        ),
    )


def measure_dif_by_sex(records: DataFrame, booklet_keys: DataFrame) -> DataFrame:
    """Measure differential item functioning (DIF) by sex for each item, stratified by raw score.

    `odds_ratio` is the Mantel-Haenszel estimate, above 1 if the item favours women. `z_score` is
    women's observed minus expected correct answers, in standard errors. Items with an absolute
    value above about 3 should be reviewed.
    """

    def sum_for_sex(sex: str, col_name: str) -> Column:
        return F.sum(F.when(F.col("tp_sexo") == sex, F.col(col_name)).otherwise(0.0))

    strata = (
        count_responses(
            records.filter(F.col("tp_sexo").isin("F", "M")), booklet_keys, "tp_sexo"
        )
        .groupBy("co_item", "right_count")
        .agg(
            sum_for_sex("F", "responses").alias("women"),
            sum_for_sex("F", "right").alias("women_right"),
            sum_for_sex("M", "responses").alias("men"),
            sum_for_sex("M", "right").alias("men_right"),
        )
    )
    women, women_correct, men, men_correct = map(
        F.col, ("women", "women_right", "men", "men_right")
    )
    total = women + men
    total_correct = women_correct + men_correct
    odds_numerator = F.sum(women_correct * (men - men_correct) / total)
    odds_denominator = F.sum(men_correct * (women - women_correct) / total)
    variance = F.try_divide(
        women * men * total_correct * (total - total_correct),
        total * total * (total - 1),
    )
    return strata.groupBy("co_item").agg(
        F.sum(women).cast("bigint").alias("female_responses"),
        F.sum(men).cast("bigint").alias("male_responses"),
        F.try_divide(odds_numerator, odds_denominator).alias("odds_ratio"),
        F.try_divide(odds_numerator - odds_denominator, F.sqrt(F.sum(variance))).alias(
            "z_score"
        ),
    )


def find_mismatched_scores(records: DataFrame, booklet_keys: DataFrame) -> DataFrame:
    """Find mathematics scores that are extreme outliers for their booklet and raw score."""
    group_cols = ["co_prova_mt", "right_count"]
    scored = records.filter(is_score("nu_nota_mt")).withColumn(
        "score", parse_score("nu_nota_mt")
    )
    sheets = grade_sheets(scored, booklet_keys, "nu_inscricao", "score")
    return find_extreme_outliers(
        materialize(sheets.select("nu_inscricao", *group_cols, "score")), group_cols
    )


def booklet_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean score and reliability across booklets to detect a misprinted booklet or key."""
    booklet_keys = read_source(spark, data_dir, "booklet_keys")
    return measure_reliability(read_year(spark, data_dir), booklet_keys)


def question_fairness_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how question difficulty differs between women and men with the same raw score."""
    return measure_dif_by_sex(
        read_year(spark, data_dir), read_source(spark, data_dir, "booklet_keys")
    )


def math_score_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag published mathematics scores that are inconsistent with the candidate's answer sheet."""
    booklet_keys = read_source(spark, data_dir, "booklet_keys")
    return find_mismatched_scores(read_year(spark, data_dir), booklet_keys)
