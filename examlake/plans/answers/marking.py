"""Grading of answer sheets against booklet answer keys, and per-item statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.exact import widen_count
from examlake.functions.positions import (
    count_per_position,
    matching_positions_mask,
    char_positions_mask,
    collect_positions_mask,
)
from examlake.operators.cleaning import with_computed
from examlake.operators.skew import lookup_join
from examlake.schema import SHEET_LENGTH
from examlake.sources.dataset import read_source, read_year

OPTIONS = "ABCDE"
BLANK_ANSWER = "."


def _is_valid_question() -> Column:
    return F.col("co_posicao").between(1, SHEET_LENGTH) & (F.col("tx_gabarito") != "")


def questions(booklet_keys: DataFrame) -> DataFrame:
    """Return each valid question's booklet, zero-based `pos`, item and correct answer."""
    return booklet_keys.filter(_is_valid_question()).select(
        F.col("co_prova").alias("co_prova_mt"),
        (F.col("co_posicao") - 1).alias("pos"),
        "co_item",
        "tx_gabarito",
    )


def build_answer_keys(booklet_keys: DataFrame) -> DataFrame:
    """Build one row per booklet with its answer `key` string and question position bitmasks.

    `letter_bits` is the subset of `question_bits` whose correct answer is a single character.
    """
    has_letter = _is_valid_question() & (F.length("tx_gabarito") == 1)
    position = F.col("co_posicao") - 1
    # A booklet has one row per position, so at most SHEET_LENGTH entries are collected.
    entries = F.collect_list(F.when(has_letter, F.struct("co_posicao", "tx_gabarito")))
    ordered_letters = F.transform(
        F.sequence(F.lit(1), F.lit(SHEET_LENGTH)),
        lambda pos: F.try_element_at("letters", pos),
    )
    return (
        booklet_keys.groupBy(F.col("co_prova").alias("co_prova_mt"))
        .agg(
            F.map_from_entries(entries).alias("letters"),
            collect_positions_mask(F.when(_is_valid_question(), position)).alias(
                "question_bits"
            ),
            collect_positions_mask(F.when(has_letter, position)).alias("letter_bits"),
        )
        .withColumn("key", F.array_join(ordered_letters, "", BLANK_ANSWER))
        .drop("letters")
    )


def correct_answer_bitmask() -> Column:
    """Return the bitmask of correct answers for a record joined to its answer key."""
    match_mask = matching_positions_mask(
        F.col("tx_respostas_mt"), F.col("key"), SHEET_LENGTH
    )
    return match_mask.bitwiseAND(F.col("letter_bits"))


def grade_sheets(
    records: DataFrame, booklet_keys: DataFrame, *extra_cols: str
) -> DataFrame:
    """Grade each full-length sheet that has a known booklet, without exploding its answers.

    Returns `extra_cols`, the booklet and the answers, plus bitmasks of the valid questions and
    correct answers (`question_bits`, `right_bits`) and their counts (`question_count`,
    `right_count`).
    """
    answers = F.col("tx_respostas_mt")
    sheets = records.filter(F.length(answers) == SHEET_LENGTH).select(
        *extra_cols, "co_prova_mt", answers
    )
    sheets_with_keys = lookup_join(
        sheets, build_answer_keys(booklet_keys), ["co_prova_mt"], "inner"
    )
    return with_computed(
        sheets_with_keys, "right_bits", correct_answer_bitmask()
    ).select(
        *sheets.columns,
        "question_bits",
        "right_bits",
        F.bit_count("question_bits").alias("question_count"),
        F.bit_count("right_bits").alias("right_count"),
    )


def count_answer_outcomes(records: DataFrame, booklet_keys: DataFrame) -> DataFrame:
    """Count correct, incorrect and blank answers per sheet, excluding annulled questions."""
    blank_mask = char_positions_mask(F.col("tx_respostas_mt"), BLANK_ANSWER)
    missed_mask = F.col("question_bits").bitwiseXOR(F.col("right_bits"))
    return (
        grade_sheets(records, booklet_keys, "nu_inscricao")
        .withColumn("unmarked_count", F.bit_count(missed_mask.bitwiseAND(blank_mask)))
        .withColumn("wrong_count", F.bit_count(missed_mask) - F.col("unmarked_count"))
        .select(
            "nu_inscricao",
            "co_prova_mt",
            "right_count",
            "wrong_count",
            "unmarked_count",
        )
    )


def count_responses(
    records: DataFrame, booklet_keys: DataFrame, *extra_cols: str
) -> DataFrame:
    """Count total (`responses`) and correct (`right`) answers per booklet and question.

    Counts are also grouped by the sheet's `right_count` and any `extra_cols`. A booklet yields
    about 2,000 counts regardless of its number of sheets, which is enough for most item analysis.
    """
    return count_graded_responses(
        grade_sheets(records, booklet_keys, *extra_cols),
        questions(booklet_keys),
        *extra_cols,
    )


def count_graded_responses(
    graded: DataFrame, included_questions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Like `count_responses`, but for already graded sheets and a subset of their `questions`."""
    group_cols = [*extra_cols, "co_prova_mt", "question_count", "right_count"]
    return (
        graded.groupBy(*group_cols)
        .agg(
            F.count("*").alias("responses"),
            count_per_position("right_bits", SHEET_LENGTH).alias("rights"),
        )
        .select(*group_cols, "responses", F.posexplode("rights").alias("pos", "right"))
        .join(included_questions.drop("tx_gabarito"), ["co_prova_mt", "pos"])
    )


def compute_item_statistics(records: DataFrame, booklet_keys: DataFrame) -> DataFrame:
    """Compute each item's proportion correct, option counts and discrimination.

    Discrimination is the item-rest correlation, between a correct answer and the score on the other
    items. Only integer sums per booklet, position and answer are shuffled to compute it.
    """
    score = F.col("right_count")
    answers = F.split("tx_respostas_mt", "")
    answer_totals = (
        grade_sheets(records, booklet_keys)
        .select("co_prova_mt", score, F.posexplode(answers).alias("pos", "mark"))
        .groupBy("co_prova_mt", "pos", "mark")
        .agg(
            F.count("*").alias("sheets"),
            F.sum(score).alias("scores"),
            F.sum(score * score).alias("squares"),
        )
        .join(questions(booklet_keys), ["co_prova_mt", "pos"])
    )
    answer = F.col("mark")
    sheet_count = F.col("sheets")
    is_correct = (answer == F.col("tx_gabarito")).cast("int")
    rest_sum = F.col("scores") - is_correct * sheet_count
    rest_sum_squares = F.col("squares") - is_correct * (
        2 * F.col("scores") - sheet_count
    )

    def co_moment(sum_xy: Column, sum_x: Column, sum_y: Column) -> Column:
        count, sum_xy, sum_x, sum_y = (
            widen_count(F.sum(c)) for c in (sheet_count, sum_xy, sum_x, sum_y)
        )
        return (count * sum_xy - sum_x * sum_y).cast("double")

    def count_sheets_where(condition: Column) -> Column:
        return F.sum(F.when(condition, sheet_count).otherwise(0))

    correct_count = is_correct * sheet_count
    variance_product = co_moment(
        correct_count, correct_count, correct_count
    ) * co_moment(rest_sum_squares, rest_sum, rest_sum)
    return answer_totals.groupBy("co_item").agg(
        F.sum(sheet_count).alias("responses"),
        (F.sum(correct_count) / F.sum(sheet_count)).alias("right_share"),
        *(
            count_sheets_where(answer == option).alias(f"chose_{option.lower()}")
            for option in OPTIONS
        ),
        count_sheets_where(~answer.isin(*OPTIONS)).alias("chose_other"),
        F.try_divide(
            co_moment(is_correct * rest_sum, correct_count, rest_sum),
            F.sqrt(variance_product),
        ).alias("discrimination"),
    )


def answer_sheet_marking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every mathematics answer sheet against its booklet's answer key."""
    return count_answer_outcomes(
        read_year(spark, data_dir), read_source(spark, data_dir, "booklet_keys")
    )


def question_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each question's proportion correct, discrimination and option counts."""
    booklet_keys = read_source(spark, data_dir, "booklet_keys")
    return compute_item_statistics(read_year(spark, data_dir), booklet_keys)
