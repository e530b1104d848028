"""Column profiling of the raw files and row count reconciliation from bronze to the score mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.logic import any_of, first_true_label
from examlake.functions.parsing import is_score
from examlake.operators.cleaning import union_with_label
from examlake.operators.profiling import profile_text_columns
from examlake.schema import SCORE_COLUMNS, YEARS
from examlake.sources.dataset import read_all_years, read_year


def reconcile_layers(records: DataFrame) -> DataFrame:
    """Count the rows dropped by each filter and the rows remaining, per file year and state."""
    drop_reasons = {
        "no_essay": F.col("nu_nota_redacao").isNull(),
        "no_id": F.col("nu_inscricao").isNull(),
        "score_absent": any_of(F.col(name).isNull() for name in SCORE_COLUMNS),
        "score_malformed": any_of(~is_score(name) for name in SCORE_COLUMNS),
    }
    return (
        records.withColumn("fate", first_true_label(drop_reasons, "complete_rows"))
        .groupBy("file_year", F.col("sg_uf_prova").alias("uf_prova"))
        .agg(
            F.count("*").alias("bronze_rows"),
            *(
                F.count_if(F.col("fate") == status).alias(status)
                for status in (*drop_reasons, "complete_rows")
            ),
        )
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw files and the score mart, by year and state."""
    return reconcile_layers(read_all_years(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every yearly file."""
    profiles = {
        year: profile_text_columns(read_year(spark, data_dir, year)) for year in YEARS
    }
    return union_with_label(profiles, "file_year")
