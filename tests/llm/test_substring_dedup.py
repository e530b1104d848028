"""Test BWT merging against suffix sorting, and substring deduplication against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from examlake.llm import substring_dedup
from examlake.llm.bwt import Shards, transform
from examlake.llm.ragged import from_strings
from examlake.llm.substring_dedup import remove_repeats
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, random_text

STRINGS = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=25).map(bytes)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4)


def build_bwt(strings):
    return transform(*from_strings(pa.array(strings, pa.binary())))


def find_repeats_brute_force(texts, min_length):
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + min_length] for i in range(len(data) - min_length + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = {}
    for doc_id, data in enumerate(encoded):
        duplicate_mask = np.zeros(len(data), int)
        for i, window in enumerate(windows[doc_id]):
            if counts[window] > 1:
                duplicate_mask[i : i + min_length] = 1
        spans = np.flatnonzero(np.diff(duplicate_mask, prepend=0, append=0)).reshape(
            -1, 2
        )
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        expected[doc_id] = (len(data), [tuple(span) for span in spans], remaining)
    return expected


def run_remove_repeats(spark, texts, *args):
    return collect_by_id(
        remove_repeats(documents(spark, texts), *args), "n_bytes", "spans", "remaining"
    )


def test_bwt_matches_known_example():
    assert [chr(s - 1) if s else "$" for s in build_bwt([b"banana"])] == list("annb$aa")


@settings(max_examples=200, deadline=None)
@given(SHARDS, st.integers(1, 30))
def test_merge_sorts_suffixes_and_computes_lcp(shards, depth):
    strings = [string for shard in shards for string in shard]
    bwt_shards = Shards.of([build_bwt(shard) for shard in shards])
    interleave, lcp = bwt_shards.merge(depth)
    string_ids, suffix_lengths = (values[interleave] for values in bwt_shards.locate())
    prefixes = [
        strings[i][len(strings[i]) - n :][:depth]
        for i, n in zip(string_ids, suffix_lengths)
    ]
    assert prefixes == sorted(s[i:][:depth] for s in strings for i in range(len(s) + 1))
    matches_previous = [
        prev == curr and len(prev) == depth
        for prev, curr in zip(prefixes, prefixes[1:])
    ]
    assert (lcp[1:] == depth).tolist() == matches_previous


def test_removes_only_repeats_of_at_least_200_bytes(spark):
    passage = random_text("passage", 200)
    other_passage = random_text("other", 200)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{passage[300:499]}>",
        f"[{passage[300:499]}]",
        passage[600:700],
        passage[700:800],
        passage[600:800],
        f"{other_passage} twice in one text {other_passage[40:400]}",
        *[random_text("copied", 3000)] * 2,
        "é" + random_text("split", 50),
        "ĩ" + random_text("split", 50),
    ]
    assert run_remove_repeats(spark, texts) == find_repeats_brute_force(texts, 200)


@pytest.mark.parametrize("length", [1, 12])
def test_matches_brute_force_on_random_small_alphabet_texts(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)] + [
        "xyz"
    ]
    assert run_remove_repeats(spark, texts, length, 400) == find_repeats_brute_force(
        texts, length
    )


def test_passage_shared_by_all_documents_does_not_cause_skew(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(0)
    passage = random_text("hot", 50)
    bin_sizes = []
    padding = ["".join(rng.choices("abc", k=120)) for _ in range(400)]
    texts = [
        prefix + passage + suffix for prefix, suffix in zip(padding[::2], padding[1::2])
    ]
    original_merge_bins = substring_dedup._merge_bins

    def merge_bins_spy(passages_df, *args):
        bin_sizes_df = (
            passages_df.dropDuplicates(["digest"]).groupBy("home").agg(F.sum("size"))
        )
        bin_sizes.extend(size for _, size in bin_sizes_df.collect())
        return original_merge_bins(passages_df, *args)

    monkeypatch.setattr(substring_dedup, "_merge_bins", merge_bins_spy)
    assert run_remove_repeats(spark, texts, 200, 4000) == find_repeats_brute_force(
        texts, 200
    )
    assert max(bin_sizes) <= 4000
