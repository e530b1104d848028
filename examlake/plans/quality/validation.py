"""Validation rules for raw records, and the split into valid and quarantined records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.exact import exact_sum
from examlake.functions.labels import AGE_BAND_LABELS, SCHOOL_TYPE_LABELS
from examlake.functions.logic import all_of
from examlake.functions.parsing import parse_score
from examlake.operators.skew import lookup_join
from examlake.schema import COMPETENCY_COLUMNS, MAX_SCORE, PRESENT, SCORE_COLUMNS, TESTS
from examlake.sources.dataset import read_all_years, read_source
from examlake.sources.lake import TABLE_COLUMN, Lake
from examlake.sources.tables import Table
from examlake.sources.writing import overwrite_partitions

_NUMERIC_COLUMNS = (*SCORE_COLUMNS, *COMPETENCY_COLUMNS)


def _numeric_column(name: str) -> Column:
    return F.col(f"_number_{name}")


def _validation_rules() -> dict[str, Column]:
    """Return the validation predicates by rule name. A null result counts as a failure."""
    competency_total = exact_sum([_numeric_column(name) for name in COMPETENCY_COLUMNS])
    return {
        "id": F.col("nu_inscricao").rlike(r"\A[0-9]{12}\z"),
        "year": F.col("nu_ano") == F.col("file_year").cast("string"),
        "age": F.col("tp_faixa_etaria").isin(*AGE_BAND_LABELS),
        "sex": F.col("tp_sexo").isin("F", "M"),
        "school": F.col("tp_escola").isin(*SCHOOL_TYPE_LABELS),
        "city": F.col("_city_is_known"),
        "score": all_of(
            F.col(name).isNull() | _numeric_column(name).between(0, MAX_SCORE)
            for name in SCORE_COLUMNS
        ),
        "presence": all_of(
            F.col(f"tp_presenca_{test}").eqNullSafe(PRESENT)
            == F.col(f"nu_nota_{test}").isNotNull()
            for test in TESTS
        ),
        "essay_sum": F.coalesce(
            competency_total == _numeric_column("nu_nota_redacao"), F.lit(True)
        ),
    }


def validate_records(records: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add `broken_rules`, the comma-separated names of the failed rules, or '' if all pass.

    `records` must have a `file_year` column.
    """
    city_lookup = municipalities.select(
        F.col("co_municipio").alias("co_municipio_prova"),
        F.col("sg_uf").alias("sg_uf_prova"),
        F.lit(True).alias("_city_is_known"),
    )
    failed_rules = (
        F.when(~predicate.eqNullSafe(True), rule)
        for rule, predicate in _validation_rules().items()
    )
    parsed_scores = {f"_number_{name}": parse_score(name) for name in _NUMERIC_COLUMNS}
    joined = lookup_join(
        records.withColumns(parsed_scores),
        city_lookup,
        ["co_municipio_prova", "sg_uf_prova"],
    )
    return joined.select(
        *records.columns, F.concat_ws(",", *failed_rules).alias("broken_rules")
    )


def store_validation_results(lake: Lake, results: DataFrame) -> tuple[Table, Table]:
    """Write and register the validated and quarantined tables, and return them in that order.

    The tables are two partitions of a single Parquet write, so the input is read once and every
    record is written to exactly one of them.
    """
    base_path = f"{lake.silver}/checked_records"
    table_names = ("validated_records", "quarantined_records")
    target_table = F.when(F.col("broken_rules") == "", table_names[0]).otherwise(
        table_names[1]
    )
    overwrite_partitions(
        results.withColumn(TABLE_COLUMN, target_table),
        base_path,
        "parquet",
        TABLE_COLUMN,
    )

    def register_table(name: str) -> Table:
        table = Table(lake.database, name, f"{base_path}/{TABLE_COLUMN}={name}")
        if not table.is_stored():
            table.overwrite(results.limit(0))
        table.register(results.schema)
        return table

    return tuple(map(register_table, table_names))


def record_validation(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Split all raw records into validated and quarantined tables, and return the rule failures."""
    municipalities = read_source(spark, data_dir, "municipalities")
    results = validate_records(read_all_years(spark, data_dir), municipalities)
    _, quarantine = store_validation_results(lake or Lake.scratch(spark), results)
    return quarantine.read().select("file_year", "nu_inscricao", "broken_rules")
