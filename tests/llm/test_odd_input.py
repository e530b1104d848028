"""Operator contracts for null and duplicate IDs, extra columns, long texts and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from examlake.llm.bpe import encode_documents
from examlake.llm.decontamination import find_contamination
from examlake.llm.exact_dedup import exact_duplicates
from examlake.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from examlake.llm.language_id import identify_languages, train_language_model
from examlake.llm.language_model import score_documents
from examlake.llm.near_dedup import near_duplicates
from examlake.llm.sanitisation import sanitise
from examlake.llm.substring_dedup import remove_repeats
from examlake.llm.token_counts import count_tokens
from examlake.llm.toxicity import score_toxicity, train_toxicity_model
from examlake.sources.summaries import summary_frame
from tests.llm.support import random_text
from tests.support import assert_rows

INTERNAL_COLUMN_NAMES = (
    "count size row start end offset digest term ids spans score kept toxic _salt _slot"
)


def benchmark(docs):
    return summary_frame(
        docs.sparkSession, [(1, "same words")], "item_id long, text string"
    )


def labels(docs):
    return summary_frame(
        docs.sparkSession, [(3, 1), (4, 0), (1, 0)], "doc_id long, toxic int"
    )


OPERATORS = {
    "near_duplicates": near_duplicates,
    "sanitise": sanitise,
    "find_contamination": lambda docs: find_contamination(docs, benchmark(docs)),
    "count_tokens": lambda docs: count_tokens(docs, WORD_TOKENIZER),
    "score_documents": lambda docs: score_documents(docs, passes=1),
    "encode_documents": lambda docs: encode_documents(docs, BYTE_TOKENIZER),
    "remove_repeats": remove_repeats,
    "score_toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, labels(docs))
    ),
    "exact_duplicates": exact_duplicates,
    "identify_languages": lambda docs: identify_languages(
        docs, train_language_model(docs)
    ),
}


@pytest.fixture(scope="module")
def results(spark):
    """Run every operator on every input, concurrently because small jobs leave most cores idle."""
    long_text = " ".join(f"{random_text(i % 7, 8)} {i}" for i in range(6000))
    clean_docs = [
        (-5, long_text, "aa"),
        (1, "", "aa"),
        (2, "", None),
        (3, "the same words", "bb"),
        (4, "the greater text", "aa"),
        (1 << 62, "the same words", None),
    ]
    dirty_docs = [
        *clean_docs[:1],
        (1, None, "aa"),
        *clean_docs[2:],
        clean_docs[3],
        (4, "a lesser text", "aa"),
    ]
    dirty_docs += [(None, "no id", "cc"), (None, None, None)]
    clean_docs, dirty_docs = (
        summary_frame(spark, rows, "doc_id long, text string, lang string").coalesce(2)
        for rows in (clean_docs, dirty_docs)
    )
    dirty_docs = dirty_docs.withColumns(
        {name: F.lit("extra") for name in INTERNAL_COLUMN_NAMES.split()}
    )
    inputs = {"tidy": clean_docs, "odd": dirty_docs, "empty": dirty_docs.limit(0)}
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, input_name): pool.submit(operator, docs)
            for name, operator in OPERATORS.items()
            for input_name, docs in inputs.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_dirty_and_clean_inputs_produce_same_result(results, name):
    expected = results[name, "tidy"].result().collect()
    assert sorted(row.doc_id for row in expected) == [-5, 1, 2, 3, 4, 1 << 62]
    assert_rows(results[name, "odd"].result(), expected)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result_with_same_schema(results, name):
    result_df = results[name, "empty"].result()
    assert result_df.collect() == []
    assert result_df.dtypes == results[name, "tidy"].result().dtypes
