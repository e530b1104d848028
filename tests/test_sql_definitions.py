"""Compare each job's output with the result of running its SQL definition in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from examlake.jobs import discover_jobs
from examlake.sql_definitions import sql_definition
from tests.support import assert_matches_sql, thresholds_lowered

JOBS = discover_jobs()
JOBS_WITH_SQL_DEFINITION = sorted(
    name for name, job in JOBS.items() if sql_definition(job)
)
JOBS_WITH_LARGE_INPUT_PATH = [
    "answer_sheet_marking",
    "candidate_national_rank",
    "city_score_outliers",
    "correction_history",
    "delivery_file_manifest",
    "delivery_file_read",
    "delivery_redundant_files",
    "dictionary_recode",
    "gold_corrections_merge",
    "mart_counts_incremental",
    "public_microdata_release",
    "record_validation",
    "registration_erasure",
    "similar_answer_groups",
    "similar_answer_pairs",
    "state_essay_means_as_of",
    "stream_corrections_upsert",
    "stream_score_change_alerts",
]


@pytest.fixture(scope="class")
def comparisons(spark, request):
    """Run the class's selected comparisons concurrently, since small jobs leave most cores idle."""

    def compare(name, data_dir):
        assert_matches_sql(
            JOBS[name](spark, data_dir), sql_definition(JOBS[name]), data_dir
        )

    cases = (
        test.callspec.params
        for test in request.session.items
        if test.cls is request.cls
    )
    pool = ThreadPoolExecutor(5)
    yield {
        (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
        for name, tables in ((case["name"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


class TestAsConfigured:
    @pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
    @pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
    def test_job_matches_sql_definition(self, comparisons, name, tables):
        comparisons[name, tables].result()


class TestWithoutBroadcastsAndWithHotKeysSplit:
    @pytest.fixture(scope="class", autouse=True)
    @staticmethod
    def as_if_large(spark):
        with thresholds_lowered(spark):
            yield

    @pytest.mark.parametrize("name", JOBS_WITH_LARGE_INPUT_PATH)
    @pytest.mark.parametrize("tables", ["awkward_dir"])
    def test_job_matches_sql_definition(self, comparisons, name, tables):
        comparisons[name, tables].result()


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_WITH_SQL_DEFINITION))
def test_job_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
