"""Test token counts, encoding and decoding against the tokenizers library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from examlake.llm.blocks import make_block
from examlake.llm.bpe import chunk_bounds, make_decoder, encode_documents
from examlake.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from examlake.llm.ragged import to_strings
from examlake.llm.segments import SegmentCache, load_tokenizer, segment_bounds
from examlake.llm.token_counts import count_tokens
from examlake.sources.summaries import summary_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    read_source_table,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\v.,;!'<|>aZ7é́  \u0085\x1cΣİ漢😀",
    *("  ", "'s", "'ll", " the", "<|endoftext|>", "<|startoftext|>"),
]


@pytest.fixture(scope="module")
def libraries():
    return {file: load_tokenizer(file) for file in (BYTE_TOKENIZER, WORD_TOKENIZER)}


@pytest.fixture(scope="module")
def texts(small_dir):
    rng = random.Random(0)
    fuzz_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=300)) for _ in range(100)]
    overlapping_texts = [
        f"{random_text(seed, seed)}{fuzz_texts[0]} {random_text('shared', 400)}"
        for seed in range(12)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *read_source_table(small_dir).text,
        *overlapping_texts,
    ]


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=20).map(
        "".join
    )
)
def test_segmentation_preserves_token_ids(libraries, text):
    block = make_block(pa.array([text]))
    segments = to_strings(
        block.data, segment_bounds(block.data, block.bounds)
    ).to_pylist()
    for tokenizer in libraries.values():
        token_ids = [
            token
            for segment in segments
            for token in get_token_ids(tokenizer, segment.decode())
        ]
        assert token_ids == get_token_ids(tokenizer, text)


@pytest.mark.parametrize("file", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_counts_match_library_for_frequent_and_rare_terms(
    spark, libraries, texts, file, monkeypatch
):
    monkeypatch.setattr("examlake.llm.vocabulary.FREQUENT_TERM_BYTES", 50_000)
    assert collect_by_id(
        count_tokens(documents(spark, texts), file), "n_bytes", "n_tokens"
    ) == {
        doc_id: (len((text or "").encode()), len(get_token_ids(libraries[file], text)))
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("chunk_bytes", [16, 512])
def test_token_ids_match_library_and_round_trip(spark, libraries, texts, chunk_bytes):
    encoded_df = encode_documents(
        documents(spark, texts), BYTE_TOKENIZER, chunk_bytes, True
    )
    decoded_df = encoded_df.withColumn("text", make_decoder(BYTE_TOKENIZER)("ids"))
    actual = collect_by_id(decoded_df, "ids", "text", "decoded", "n_reused")
    for doc_id, text in enumerate(texts):
        assert actual[doc_id][:3] == (
            get_token_ids(libraries[BYTE_TOKENIZER], text),
            text or "",
            text or "",
        )
    assert all(actual[doc_id][3] > 0 for doc_id in range(len(texts) - 12, len(texts)))


def test_encodes_hot_chunks_shared_across_documents(spark, libraries, as_if_large):
    text = random_text("hot", 300)
    actual = collect_by_id(
        encode_documents(documents(spark, [text] * 30), BYTE_TOKENIZER), "ids"
    )
    assert actual == dict.fromkeys(
        range(30), get_token_ids(libraries[BYTE_TOKENIZER], text)
    )


def test_cache_recomputes_segments_that_exceed_capacity():
    cache_misses = []

    def compute_lengths(segments):
        cache_misses.extend(segments)
        return list(map(len, segments))

    cache = SegmentCache(compute_lengths, pa.int32(), most_bytes=100)
    long_segment = "x" * 200
    for segments in (["a", "bb"], [long_segment, "a"], ["bb", long_segment]):
        assert cache(pa.array(segments, pa.large_binary())).to_pylist() == list(
            map(len, segments)
        )
    assert cache_misses == ["a", "bb", long_segment, long_segment]


def test_chunk_boundaries_are_shift_invariant():
    passage = random_text("passage", 2000)
    blocks = (make_block(pa.array([text])) for text in (passage, "xyz" + passage))
    bounds, shifted_bounds = (chunk_bounds(block, 512) for block in blocks)
    assert len(bounds) > 10
    assert np.array_equal(bounds[bounds > 32], shifted_bounds[shifted_bounds > 35] - 3)


def test_decoder_handles_invalid_utf8_and_unknown_ids(spark, libraries):
    rng = random.Random(1)
    tokenizer = libraries[BYTE_TOKENIZER]
    id_sequences = [
        [],
        [50256, 99999],
        *(rng.choices(range(256), k=12) for _ in range(200)),
    ]
    ids_df = summary_frame(
        spark, [*enumerate(id_sequences), (-1, None)], "doc_id long, ids array<int>"
    )
    expected = dict(
        enumerate(tokenizer.decode_batch(id_sequences, skip_special_tokens=False))
    )
    decoded_df = ids_df.withColumn("text", make_decoder(BYTE_TOKENIZER)("ids"))
    assert collect_by_id(decoded_df, "text") == {-1: "", **expected}


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    cross_word_tokenizer = Tokenizer(
        models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])
    )
    cross_word_tokenizer.save(str(tmp_path / "tokenizer.json"))
    with pytest.raises(ValueError, match="across words"):
        load_tokenizer(str(tmp_path / "tokenizer.json"))
    with pytest.raises(ValueError, match="lossless"):
        encode_documents(documents(spark, ["a"]), WORD_TOKENIZER)
