"""Tests comparing exact deduplication with a reference that groups by full text."""

import pytest
from pyspark.sql import functions as F

from examlake.llm.exact_dedup import POLYNOMIALS, exact_duplicates, compute_fingerprints
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents


def brute_force_exact_dedup(texts):
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault(text or "", []).append(doc_id)
    return {
        doc_id: (ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    }


def run_exact_dedup(spark, texts, **options):
    result_df = exact_duplicates(documents(spark, texts), **options)
    return collect_by_id(result_df, "keep_id", "group_size", "kept")


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 16])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    binary_df = documents(spark, texts).withColumn("text", F.col("text").cast("binary"))
    assert collect_by_id(
        compute_fingerprints(binary_df, chunk_bytes), "fingerprint"
    ) == {
        doc_id: [
            sum(byte * pow(base, i, prime) for i, byte in enumerate(text.encode()))
            % prime
            for prime, base in POLYNOMIALS
        ]
        for doc_id, text in enumerate(texts)
    }


def test_only_identical_texts_are_grouped(spark, at_either_size):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 2999 + "b",
        "A",
        "a ",
        "\x00",
        "\x00\x00",
        *["hot"] * 60,
    ]
    assert run_exact_dedup(spark, texts, chunk_bytes=100) == brute_force_exact_dedup(
        texts
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    anagrams = ["abc", "acb", "abc", "bca", "acb", "abc"]
    byte_sum_hash = [(251, 1)]
    assert run_exact_dedup(
        spark, anagrams, chunk_bytes=1, polynomials=byte_sum_hash
    ) == brute_force_exact_dedup(anagrams)
