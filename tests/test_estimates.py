"""Test sketches against exact results, and samples, intervals and weights against their definitions."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from examlake.operators.sampling import stratified_sample
from examlake.plans.estimates.inference import (
    RAKING_MARGINS,
    SAMPLE_COLUMNS,
    draw_research_sample,
    state_mean_bootstrap,
    state_mean_intervals,
    stratified_candidate_sample,
    compute_nonresponse_weights,
)
from examlake.plans.estimates.sketches import (
    approx_city_score_quantiles,
    approx_distinct_candidates,
)
from examlake.plans.records import filter_with_essay_score
from examlake.sources.dataset import read_year
from tests.support import assert_rows, select_rows, read_view


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reordered(df):
    return df.repartition(5).sortWithinPartitions(F.rand(1))


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    query = (
        "file_year, co_municipio_prova, subject, list(score ORDER BY score) FROM scores"
    )
    sorted_scores = {
        row[:3]: row[3] for row in select_rows(f"{query} GROUP BY ALL", data_dir)
    }
    estimates = {
        row[:3]: row for row in approx_city_score_quantiles(spark, data_dir).collect()
    }
    assert estimates.keys() == sorted_scores.keys()
    for group, scores in sorted_scores.items():
        count, row = len(scores), estimates[group]
        assert row.score_count == count
        assert row.p10 <= row.p50 <= row.p90
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = np.flatnonzero(np.array(scores) == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.01 * count + 1


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, data_dir
):
    exact_counts = select_rows(
        "['state_year', 'state', NULL, 'all'][grouping(sg_uf_prova, file_year) + 1], "
        "sg_uf_prova, file_year, count(*), count(DISTINCT nu_inscricao), count(DISTINCT co_escola) "
        "FROM records GROUP BY ROLLUP (sg_uf_prova, file_year)",
        data_dir,
    )
    estimates = {
        row[:4]: row[4:]
        for row in approx_distinct_candidates(spark, data_dir).collect()
    }
    assert estimates == {
        row[:4]: pytest.approx(row[4:], rel=0.03) for row in exact_counts
    }


def test_sample_draws_five_percent_of_each_stratum(spark, data_dir):
    population = Counter(
        select_rows(f"{', '.join(SAMPLE_COLUMNS)} FROM gold", data_dir)
    )
    stratum_sizes = Counter(row[:2] for row in population.elements())
    expected_sizes = {
        stratum: math.ceil(size / 20) for stratum, size in stratum_sizes.items()
    }
    sample = stratified_candidate_sample(spark, data_dir).collect()
    assert Counter(row[:5] for row in sample) <= population
    assert Counter(row[:2] for row in sample) == expected_sizes
    assert all(
        row[5:]
        == (stratum_sizes[row[:2]], stratum_sizes[row[:2]] / expected_sizes[row[:2]])
        for row in sample
    )
    assert_rows(
        draw_research_sample(
            reordered(filter_with_essay_score(read_year(spark, data_dir)))
        ),
        sample,
    )


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    num_strata = 2000
    seats = F.lit([*range(4), *[4] * 3])
    df = spark.range(num_strata).select("id", F.explode(seats).alias("seat"))
    sample_counts = (
        stratified_sample(df, ["id"], one_in=4, seed=0)
        .groupBy("seat")
        .count()
        .collect()
    )
    expected_per_row = num_strata * 2 / 7
    expected = dict.fromkeys(range(4), expected_per_row) | {4: 3 * expected_per_row}
    assert dict(sample_counts) == pytest.approx(expected, rel=0.12)


def test_bootstrap_bounds_are_about_two_standard_errors_from_mean(spark, data_dir):
    state_stats = select_rows(
        "sg_uf_prova, count(*), avg(overall), stddev_samp(overall) / sqrt(count(*)) "
        "FROM complete WHERE file_year = 2022 GROUP BY 1 HAVING count(*) >= 30",
        data_dir,
    )
    intervals = {
        row.uf_prova: row for row in state_mean_bootstrap(spark, data_dir).collect()
    }
    assert len(intervals) == len(state_stats) > 0
    for state, count, mean, std_error in state_stats:
        row = intervals[state]
        assert (row.candidates, row.mean_score) == (count, pytest.approx(mean))
        assert 1.3 < (mean - row.lower_bound) / std_error < 2.7
        assert 1.3 < (row.upper_bound - mean) / std_error < 2.7

    columns = ["uf_prova", "lower_bound", "upper_bound"]
    recomputed_df = state_mean_intervals(reordered(read_year(spark, data_dir))).select(
        columns
    )
    assert_rows(
        recomputed_df,
        [[row[name] for name in columns] for row in intervals.values()],
        tolerance=0,
    )


def test_cell_level_raking_matches_record_level_raking(spark, awkward_dir):
    margins = list(RAKING_MARGINS)
    population_pdf = read_view("records_2022", awkward_dir)[margins].fillna("none")
    weighted_pdf = read_view("complete WHERE file_year = 2022", awkward_dir)[
        margins
    ].fillna("none")
    weighted_pdf["weight"] = 1.0
    for margin in margins * 20:
        target_totals = weighted_pdf[margin].map(population_pdf[margin].value_counts())
        weighted_pdf["weight"] *= target_totals / weighted_pdf.groupby(margin)[
            "weight"
        ].transform("sum")
    assert_rows(
        compute_nonresponse_weights(read_year(spark, awkward_dir)).fillna("none"),
        [
            (*cell, len(weights), weights.mean())
            for cell, weights in weighted_pdf.groupby(margins)["weight"]
        ],
    )
