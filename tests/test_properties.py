"""Property-based tests of invariants that must hold for any input records."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from examlake.plans.layers.gold import build_gold_rows
from examlake.plans.marts.counts import (
    count_by_age_and_sex,
    count_by_school_and_city,
    pool_small_cells,
)
from examlake.plans.marts.scores import extract_complete_scores
from examlake.plans.quality.accounting import reconcile_layers
from examlake.plans.quality.disclosure import anonymise
from examlake.schema import CORE_COLUMNS
from tests.support import create_records_df

values = st.sampled_from(
    ["1", "1", "2", "2", "3", "2022", " 7.5", "17 anos", "", " ", None]
)
rows = st.fixed_dictionaries(dict.fromkeys(CORE_COLUMNS, values))
records = st.lists(st.tuples(rows, st.integers(1, 5)), max_size=25).map(
    lambda row_counts: [row for row, copies in row_counts for _ in range(copies)]
)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@few_examples
@given(records)
def test_count_marts_count_each_gold_row_once(spark, records):
    gold_df = build_gold_rows(create_records_df(spark, records))
    for mart in (count_by_age_and_sex, count_by_school_and_city):
        groups = mart(gold_df).collect()
        assert len({row[:-1] for row in groups}) == len(groups)
        assert sum(row[-1] for row in groups) == sum(
            bool(r["nu_nota_redacao"]) for r in records
        )


@few_examples
@given(records)
def test_pooling_preserves_total_and_merges_small_cells(spark, records):
    cells = pool_small_cells(create_records_df(spark, records), smallest=4).collect()
    assert sum(cell.total for cell in cells) == len(records)
    assert [cell.pool_level for cell in cells if cell.total < 4] in ([], ["nation"])


@few_examples
@given(records)
def test_score_extract_matches_reconciled_complete_row_counts(spark, records):
    raw_df = create_records_df(spark, records)
    extract = extract_complete_scores(build_gold_rows(raw_df)).collect()
    assert all(None not in row[:6] for row in extract)
    reconciliation = reconcile_layers(
        raw_df.withColumn("file_year", F.lit(2022))
    ).collect()
    assert all(row.bronze_rows == sum(row[3:]) for row in reconciliation)
    complete_counts = Counter(
        {row.uf_prova: row.complete_rows for row in reconciliation}
    )
    assert Counter(row.uf_prova for row in extract) == complete_counts


@settings(few_examples, max_examples=4)
@given(records)
def test_anonymise_preserves_row_count_and_suppresses_rare_quasi_identifiers(
    spark, records
):
    anonymised = anonymise(create_records_df(spark, records), safe_size=4).collect()
    assert len(anonymised) == len(records)
    group_sizes = Counter(anonymised)
    assert all(
        size >= 4 or not any(quasi_ids) for (_, *quasi_ids), size in group_sizes.items()
    )
