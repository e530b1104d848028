"""Tests comparing benchmark contamination detection with a brute-force n-gram search."""

import re

from examlake.llm.decontamination import find_contamination
from examlake.sources.summaries import summary_frame
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, random_text


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        for ngram in (item[i : i + 10] for i in range(max(len(item) - 9, bool(item)))):
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def run_find_contamination(spark, texts, items):
    benchmark_df = summary_frame(spark, items, "item_id long, text string")
    return find_contamination(documents(spark, texts), benchmark_df)


def test_finds_all_occurrences_of_benchmark_ngrams(spark, at_either_size):
    question = random_text("question", 30).split()
    items = [
        (9, " ".join(question)),
        (10, " ".join(question[15:]) + " and more"),
        (10, "ONE, two!"),
        (11, "a"),
        (12, "ab " * 12),
        (13, "it s 12 5"),
        (13, "it s 12 5"),
        (14, None),
        (15, "?!"),
        (None, "runs of space"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(question),
        f"{random_text(1, 40)} {'; '.join(question[3:13]).upper()} {random_text(2, 5)}",
        " ".join(question[:9]),
        " ".join(question[9:18]),
        " ".join([*question[:12], "gap", *question[12:]]),
        " ".join(reversed(question)),
        *[" ".join(question[-10:])] * 20,
    ]
    actual = collect_by_id(
        run_find_contamination(spark, texts, items), "n_words", "n_hit", "item_ids"
    )
    assert actual == {
        doc_id: brute_force_contamination(text, items)
        for doc_id, text in enumerate(texts)
    }


def test_merges_overlapping_matches_into_word_spans(spark):
    result_df = run_find_contamination(
        spark, ["x a b c y y b c"], [(1, "a b"), (2, "b c")]
    )
    assert collect_by_id(result_df, "spans") == {0: [(1, 4), (6, 8)]}


def test_empty_benchmark_has_no_matches(spark):
    result_df = run_find_contamination(spark, ["some words"], [])
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == {0: (2, 0, [])}
