"""Ability scoring with a three-parameter item response theory (IRT) model.

Each item has a response curve with difficulty, discrimination and guessing parameters. Scores
depend on which answers are correct, not just how many: a correct answer to a hard item carries
little weight if the candidate missed the easy ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.fitting import constant_vector, index_distinct_values
from examlake.operators.item_response import (
    ItemCurves,
    estimate_abilities,
    fit_curves,
    pack_sheets,
)
from examlake.operators.skew import lookup_join
from examlake.plans.answers.difficulty import SCALE_CENTRE, SCALE_UNIT
from examlake.plans.answers.marking import grade_sheets, questions
from examlake.sources.dataset import read_source, read_year
from examlake.sources.lake import Lake
from examlake.sources.scratch import materialize
from examlake.sources.tables import Table


def fit_response_curves(records: DataFrame, booklet_keys: DataFrame) -> DataFrame:
    """Fit a response curve for each answered item, with difficulty on the exam's scale."""
    return _fit_stored_sheets(
        materialize(_prepare_sheets(records, booklet_keys)), booklet_keys
    )


def _fit_stored_sheets(
    materialized_sheets: DataFrame, booklet_keys: DataFrame
) -> DataFrame:
    batches = materialize(pack_sheets(materialized_sheets))
    form_counts = batches.groupBy("form").agg(
        F.sum(F.size("sheets")).alias("responses")
    )
    form_items = materialize(_select_form_items(booklet_keys).join(form_counts, "form"))
    item_indices, num_items = index_distinct_values(form_items, "co_item", "item")
    batches_with_layouts = lookup_join(
        batches, _build_layouts(form_items, item_indices), ["form"], "inner"
    )
    curves = fit_curves(materialize(batches_with_layouts), num_items)
    discrimination, difficulty, guessing = (
        constant_vector(values)[F.col("item")] for values in curves
    )
    return (
        form_items.groupBy("co_item")
        .agg(F.sum("responses").alias("responses"))
        .join(item_indices, "co_item")
        .select(
            "co_item",
            "responses",
            (SCALE_CENTRE + SCALE_UNIT * difficulty).alias("difficulty"),
            discrimination.alias("discrimination"),
            guessing.alias("guessing"),
        )
    )


def score_sheets(
    records: DataFrame, booklet_keys: DataFrame, curves: DataFrame | None = None
) -> DataFrame:
    """Estimate each sheet's `ability_score` and `standard_error` on the exam's scale.

    Records are read and graded only once, whether or not previously fitted `curves` are provided.
    Items without a curve are ignored.
    """
    sheets = _prepare_sheets(records, booklet_keys, "nu_inscricao")
    if curves is None:
        sheets = materialize(sheets)
        curves = _fit_stored_sheets(sheets, booklet_keys)
    curves_pdf = curves.toPandas()
    difficulty = (curves_pdf["difficulty"].to_numpy(float) - SCALE_CENTRE) / SCALE_UNIT
    model = ItemCurves(
        curves_pdf["discrimination"].to_numpy(),
        difficulty,
        curves_pdf["guessing"].to_numpy(),
    )
    item_indices = records.sparkSession.createDataFrame(
        curves_pdf[["co_item"]].reset_index(), "item int, co_item bigint"
    )
    layouts = _build_layouts(_select_form_items(booklet_keys), item_indices)
    return estimate_abilities(lookup_join(sheets, layouts, ["form"]), model).select(
        "nu_inscricao",
        F.col("form").alias("co_prova_mt"),
        F.bit_count("right_bits").alias("right_count"),
        (SCALE_CENTRE + SCALE_UNIT * F.col("ability")).alias("ability_score"),
        (SCALE_UNIT * F.col("ability_error")).alias("standard_error"),
    )


def _prepare_sheets(
    records: DataFrame, booklet_keys: DataFrame, *extra_cols: str
) -> DataFrame:
    graded = grade_sheets(records, booklet_keys, *extra_cols)
    return graded.select(*extra_cols, F.col("co_prova_mt").alias("form"), "right_bits")


def _select_form_items(booklet_keys: DataFrame) -> DataFrame:
    return questions(booklet_keys).select(
        F.col("co_prova_mt").alias("form"), "pos", "co_item"
    )


def _build_layouts(form_items: DataFrame, item_indices: DataFrame) -> DataFrame:
    """Collect each form's (position, item) pairs. One item per position bounds the list size."""
    layout = F.collect_list(F.struct("pos", "item")).alias("layout")
    return form_items.join(item_indices, "co_item").groupBy("form").agg(layout)


def curves_table(lake: Lake) -> Table:
    """Return the table that stores the output of `question_response_curves`."""
    return lake.table(lake.gold, "question_curves")


def question_response_curves(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Fit item difficulty, discrimination and guessing, and publish them if `lake` is given."""
    booklet_keys = read_source(spark, data_dir, "booklet_keys")
    curves = fit_response_curves(read_year(spark, data_dir), booklet_keys)
    return curves_table(lake).publish(curves) if lake else curves


def candidate_ability_scores(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Re-estimate every candidate's mathematics ability from the answer sheet.

    Response curves are fitted only if they are not already stored in the lake.
    """
    if not lake:
        curves = None
    elif curves_table(lake).is_stored():
        curves = curves_table(lake).read_files()
    else:
        curves = question_response_curves(spark, data_dir, lake)
    booklet_keys = read_source(spark, data_dir, "booklet_keys")
    return score_sheets(read_year(spark, data_dir), booklet_keys, curves)
