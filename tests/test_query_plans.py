"""Test the physical plan properties that keep jobs efficient on large inputs."""

import re

import pytest

from examlake.jobs import discover_jobs
from examlake.schema import SCORE_COLUMNS
from tests.support import get_executed_plan

JOBS = discover_jobs()
EXPECTED_SHUFFLE_COUNTS = {
    "complete_scores_extract": 0,
    "dictionary_recode": 0,
    "missing_score_imputation": 0,
    "mart_school_city": 1,
    "mart_city_codes": 1,
    "attendance_by_city": 1,
    "layer_reconciliation": 1,
    "registration_dedup": 1,
    "school_type_gap": 1,
    "score_correlations": 1,
    "state_year_over_year": 1,
    "demographic_cube": 2,
}


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda name: get_executed_plan(JOBS[name](spark, small_dir))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_only_partial_aggregates_are_shuffled(plan_of, name):
    plan = plan_of(name)
    shuffle_inputs = re.findall(r"\bExchange .*\n(.*)", plan)
    assert len(shuffle_inputs) == EXPECTED_SHUFFLE_COUNTS[name]
    assert all("partial_" in node for node in shuffle_inputs)
    assert "Python" not in plan


def test_score_extract_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of("complete_scores_extract")
    read_columns = re.findall(
        r"(\w+):string", re.search(r"ReadSchema: struct<(.*?)>", plan)[1]
    )
    assert set(read_columns) == {
        "nu_inscricao",
        "tp_faixa_etaria",
        "sg_uf_prova",
        *SCORE_COLUMNS,
    }
    pushdown_columns = re.findall(r"IsNotNull\((\w+)\)", plan)
    assert set(pushdown_columns) == {"nu_inscricao", *SCORE_COLUMNS}


def test_label_lookup_uses_map_literal(plan_of):
    plan = plan_of("complete_scores_extract")
    assert "element_at(map(keys: [1,2,3" in plan
    assert "regexp_replace" not in plan


def test_top_candidates_uses_partial_window_group_limit(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 100, Partial", plan_of("top_candidates_by_state")
    )


@pytest.mark.parametrize(
    "name", ["candidate_national_rank", "score_linking_table", "state_score_quantiles"]
)
def test_exact_order_statistics_avoid_single_partition(plan_of, name):
    plan = plan_of(name)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)
    assert all(
        "slice" in keys for keys in re.findall(r"windowspecdefinition\((.*?)\)", plan)
    )


def test_answer_sheets_are_scored_once_without_shuffle(plan_of):
    post_join_plan = plan_of("booklet_reliability").split(
        "BroadcastHashJoin [coalesce"
    )[0]
    assert post_join_plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in post_join_plan.split("ArrowEvalPython")[1]
