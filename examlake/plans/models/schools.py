"""School value-added estimates adjusted for student background, and year-over-year changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.cleaning import drop_incomplete
from examlake.operators.group_effects import fit_group_effects
from examlake.plans.rankings.schools import FEWEST_RANKED_PUPILS
from examlake.plans.records import filter_complete_records, overall_score
from examlake.schema import CURRENT_YEAR, PREVIOUS_YEAR
from examlake.sources.dataset import read_all_years, read_year

# Household income and parental education.
ADJUSTMENT_COVARIATES = ("q006", "q002")
# A school with this many students has its estimated effect shrunk by half.
SHRINKAGE_PUPILS = 10


def _get_student_scores(records: DataFrame) -> DataFrame:
    students = filter_complete_records(drop_incomplete(records, ["co_escola"]))
    return students.withColumn("overall", overall_score())


def adjust_school_means(records: DataFrame) -> DataFrame:
    """Return each school's mean overall score, both raw and adjusted for student background."""
    students = _get_student_scores(records)
    effects = fit_group_effects(
        students, "co_escola", ADJUSTMENT_COVARIATES, "overall", SHRINKAGE_PUPILS
    )
    return effects.withColumnRenamed("rows", "candidates")


def compare_school_years(
    records: DataFrame,
    earlier_year: int = PREVIOUS_YEAR,
    later_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Return each school's change in mean score between two years, with its standard error.

    Only schools with at least `FEWEST_RANKED_PUPILS` students in both years are included.
    """
    overall = F.col("overall")
    scores = {
        year: F.when(F.col("file_year") == year, overall)
        for year in (earlier_year, later_year)
    }

    def variance_of_mean(year: int) -> Column:
        return F.try_divide(F.var_samp(scores[year]), F.count(scores[year]))

    return (
        _get_student_scores(records)
        .groupBy("co_escola")
        .agg(
            *(F.count(scores[year]).alias(f"candidates_{year}") for year in scores),
            *(F.avg(scores[year]).alias(f"mean_{year}") for year in scores),
            (F.avg(scores[later_year]) - F.avg(scores[earlier_year])).alias(
                "mean_change"
            ),
            F.sqrt(variance_of_mean(earlier_year) + variance_of_mean(later_year)).alias(
                "change_error"
            ),
        )
        .filter(
            F.least(*(f"candidates_{year}" for year in scores)) >= FEWEST_RANKED_PUPILS
        )
    )


def school_adjusted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust school means for income and parental education, with shrinkage for small schools."""
    return adjust_school_means(read_year(spark, data_dir))


def school_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare school means year over year, with standard errors for assessing significance."""
    return compare_school_years(read_all_years(spark, data_dir))
