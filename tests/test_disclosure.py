"""Tests that released data cannot re-identify candidates through row values or row order."""

from collections import Counter

from pyspark.sql import functions as F

from examlake.plans.quality.disclosure import anonymise
from examlake.schema import SUBJECTS
from examlake.sources.dataset import read_year
from tests.support import read_view


def test_release_is_k_anonymous_when_all_scores_are_known(spark, medium_dir):
    released_rows = anonymise(read_year(spark, medium_dir)).collect()
    source_pdf = read_view("scored WHERE file_year = 2022", medium_dir)
    assert len(released_rows) == len(source_pdf)
    for row, group_size in Counter(released_rows).items():
        assert group_size >= 10 or set(row) == {"none", None}

    band_counts = (
        source_pdf[list(SUBJECTS)].dropna().clip(0, 900) // 100 * 100
    ).value_counts()
    released_bands = {
        tuple(row[f"band_{subject}"] for subject in SUBJECTS) for row in released_rows
    }
    assert (
        min(band_counts[bands] for bands in released_bands if None not in bands) >= 10
    )


def test_release_is_independent_of_input_order(spark, medium_dir):
    records_df = read_year(spark, medium_dir)
    shuffled_df = records_df.repartition(5).sortWithinPartitions(F.rand(1))
    assert anonymise(records_df).collect() == anonymise(shuffled_df).collect()
