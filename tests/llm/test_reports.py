"""Test reports on the source tables against SQL, the tokenizers library and held-out labels."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pandas as pd
import pytest

from examlake.llm import jobs
from examlake.llm.__main__ import main
from examlake.llm.segments import load_tokenizer
from examlake.llm.sql_definitions import report_sql
from examlake.sources.dataset import get_source_path
from tests.llm.support import read_source_table
from tests.llm.test_sanitisation import find_spans_reference
from tests.llm.test_substring_dedup import find_repeats_brute_force as count_windows


@pytest.fixture(scope="module")
def report(spark, medium_dir):
    def run_report(job):
        return job(spark, medium_dir).toPandas().set_index("doc_id").sort_index()

    with ThreadPoolExecutor(5) as pool:
        futures = {job: pool.submit(run_report, job) for job in jobs.REPORTS}
        yield lambda job: futures[job].result()


@pytest.fixture(scope="module")
def docs(medium_dir):
    return read_source_table(medium_dir).sort_index().fillna({"text": ""})


def sha256(text):
    return hashlib.sha256(
        text if isinstance(text, bytes) else text.encode()
    ).hexdigest()


def rows(pdf):
    return list(pdf.itertuples(index=False, name=None))


def assign_folds(docs, num_folds):
    return docs.index.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize("job", list(filter(report_sql, jobs.REPORTS)))
def test_report_matches_reference_sql(report, medium_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(get_source_path(medium_dir, table)).create_view(
                table
            )
        expected = connection.sql(report_sql(job))
        assert rows(report(job).reset_index()[expected.columns]) == sorted(
            expected.fetchall()
        )


def test_personal_data_spans(report, docs):
    for text, row in zip(
        docs.text, report(jobs.personal_data_spans).itertuples(), strict=True
    ):
        base_spans = [":".join(map(str, span)) for span in find_spans_reference(text)]
        assert row.base_sha256 == sha256(",".join(base_spans))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(",")) and bool(
            base_spans
        ) == bool(row.spans)


def test_document_token_counts(report, docs):
    encodings = load_tokenizer(jobs.WORD_TOKENIZER).encode_batch(list(docs.text))
    expected = [
        (len(text.encode()), len(ids), len(ids) > 2048)
        for text, ids in zip(docs.text, encodings)
    ]
    assert rows(report(jobs.document_token_counts)) == expected


def test_token_round_trip(report, docs):
    encodings = load_tokenizer(jobs.BYTE_TOKENIZER).encode_batch(list(docs.text))
    assert rows(report(jobs.token_round_trip)) == [
        (len(encoding), sha256(",".join(map(str, encoding.ids))), sha256(text))
        for text, encoding in zip(docs.text, encodings)
    ]


def test_repeated_passages(spark, small_dir):
    actual = sorted(jobs.repeated_passages(spark, small_dir).collect())
    expected = count_windows(
        read_source_table(small_dir).sort_index().text, 200
    ).values()
    assert [tuple(row[1:]) for row in actual] == [
        (size, size - len(remaining), len(spans), sha256(remaining))
        for size, spans, remaining in expected
    ]


def test_language_model_outperforms_unigram_baseline_on_held_out_set(report, docs):
    scores = report(jobs.language_model_scores)
    assert list(scores.held_out) == list(assign_folds(docs, 7) == 2)
    held_out = scores[scores.held_out]
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(
    report, docs, medium_dir
):
    scores = report(jobs.toxicity_scores)
    assert (
        list(scores.held_out) == list(assign_folds(docs, 5) == 0)
        and scores.score.between(0, 1).all()
    )
    held_out = scores[scores.held_out].join(
        read_source_table(medium_dir, "labels"), how="inner"
    )
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.6
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.02


def test_language_id_accuracy_on_held_out_set(report, docs):
    held_out = (
        report(jobs.document_languages)
        .join(docs)
        .query("held_out and lang_pred != 'und'")
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98


def test_cli_writes_report(spark, small_dir, tmp_path):
    main(["document_languages", "--data", small_dir, "--output", str(tmp_path / "out")])
    assert len(pd.read_parquet(tmp_path / "out")) == len(read_source_table(small_dir))
