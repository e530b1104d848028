"""Test the pipeline on a synthetic corpus with one test case for each stage."""

import hashlib

import pandas as pd
import pytest

import corpus_pipeline
from examlake.llm.corpus import read_table
from examlake.sources.files import list_names
from examlake.sources.scratch import checkpoint_root, materialize
from tests.llm.support import collect_by_id, random_text

QUESTION = random_text("question", 20)

# "grobnak" is a made-up toxic term.
TEXTS = {
    doc_id: random_text(doc_id, 80, 400) + " grobnak" * 3 * (doc_id < 30)
    for doc_id in range(150)
} | {
    200: random_text("copied", 50),
    201: random_text("copied", 50),
    202: random_text("edited", 100),
    203: random_text("edited", 100) + " again",
    204: f"{random_text('before', 30)} {QUESTION}",
    205: None,
    206: "",
    207: random_text("long", 30_000),
}
DROPPED_IDS_BY_STAGE = [set(range(30)), {200, 205}, {203}, {204}]


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    rows = [*TEXTS.items(), (40, TEXTS[40]), (41, ""), (None, "no id")]
    docs = pd.DataFrame(rows, columns=["doc_id", "text"]).astype({"doc_id": "Int64"})
    tables = {
        "documents": docs.assign(lang="xx", kept=False, score=0.9, row="r", _salt=1),
        "labels": pd.DataFrame({"doc_id": range(150), "toxic": [1] * 30 + [0] * 120}),
        "benchmark": pd.DataFrame({"item_id": [1], "text": [QUESTION]}),
    }
    for name, table in tables.items():
        table.to_parquet(data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_filter_drops_expected_rows_and_preserves_columns(spark, planted_dir):
    docs, expected_texts = read_table(spark, planted_dir), dict(TEXTS)
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, DROPPED_IDS_BY_STAGE):
        filtered_df = materialize(stage(spark, docs, planted_dir))
        expected_texts = {
            doc_id: text
            for doc_id, text in expected_texts.items()
            if doc_id not in dropped_ids
        }
        assert filtered_df.dtypes == docs.dtypes
        assert collect_by_id(filtered_df, "text", "score") == {
            doc_id: (text, 0.9) for doc_id, text in expected_texts.items()
        }
        docs = filtered_df


def test_pipeline_encodes_remaining_documents_and_keeps_only_final_checkpoint(
    spark, planted_dir
):
    existing_checkpoints = set(list_names(spark, checkpoint_root(spark)))
    assert collect_by_id(corpus_pipeline.run(spark, planted_dir), "decoded_sha256") == {
        doc_id: hashlib.sha256(TEXTS[doc_id].encode()).hexdigest()
        for doc_id in TEXTS.keys() - set().union(*DROPPED_IDS_BY_STAGE)
    }
    assert (
        len(set(list_names(spark, checkpoint_root(spark))) - existing_checkpoints) == 1
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_dirty_and_empty_input(spark, planted_dir, name, stage):
    docs = read_table(spark, planted_dir)
    dirty_docs = docs.where("doc_id IS NULL OR doc_id IN (40, 41, 205)")
    assert sorted(
        row.doc_id for row in stage(spark, dirty_docs, planted_dir).collect()
    ) == [40, 41, 205]
    assert stage(spark, docs.limit(0), planted_dir).collect() == []
