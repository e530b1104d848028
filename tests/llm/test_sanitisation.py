"""Test redaction of PII and revealing terms. All names, addresses and numbers are fictitious."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from examlake.llm.personal_data import find_personal_data
from examlake.llm.sanitisation import SanitisationPolicy, find_revealing_terms, sanitise
from tests.llm.support import collect_by_id, documents

TEXT_FRAGMENTS = [
    *"@.+- ()a0é",
    "b.c",
    "255",
    "256",
    "1.2.3",
    "0007",
    "4111111111111111",
    "5550100",
]
CORPUS = [
    "the Quokka keeper is ann@zoo.example today",
    "ask ANN@zoo.example about the quokka, or Xyzzy",
    "xyzzy: é quokka ann@zoo.example",
    "the quokka, far from bob@zoo.example",
    "a quokka and nobody",
    *(
        f"ask the keeper about a quote today, or is it far from é {'x' * n}"
        for n in range(45)
    ),
]


def find_spans_reference(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match):
        weighted = (
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(match)))
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19 and is_luhn_valid(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_linear_scan_matches_reference_regexes(text):
    assert find_personal_data(text) == find_spans_reference(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "@", "a@", "+1", "@a.b"])
def test_scans_very_long_tokens_in_linear_time(unit):
    assert find_personal_data(unit * 100_000 + "\n10.0.0.1")[-1][0] == "ip"


def test_masks_each_pii_type_and_reports_overlapping_spans(spark):
    text = "é 10.0.0.1@x.example, 10.0.0.256, 4111 1111 1111 1111; +1 (555) 010-0100. Ada Vole"
    result_df = sanitise(
        documents(spark, [text, "Ada Voles"]), SanitisationPolicy(names=["ada vole"])
    )
    spans = [
        ("email", 2, 20),
        ("ip", 2, 10),
        ("card", 34, 53),
        ("phone", 55, 72),
        ("name", 74, 82),
    ]
    assert collect_by_id(result_df, "spans", "clean_text") == {
        0: (spans, "é [email], 10.0.0.256, [card]; [phone]. [name]"),
        1: ([], "Ada Voles"),
    }


def test_disclosure_is_pmi_divided_by_entity_self_information(spark):
    actual = dict(
        find_revealing_terms(
            documents(spark, CORPUS), SanitisationPolicy(threshold=0.5)
        ).collect()
    )
    quokka_disclosure = math.log(3 * 50 / (3 * 5)) / math.log(50 / 3)
    assert actual == pytest.approx({"xyzzy": 1, "xyz*": 1, "quokka": quokka_disclosure})


def test_revealing_terms_are_generalised_or_removed(spark, at_either_size):
    actual = collect_by_id(
        sanitise(documents(spark, CORPUS), SanitisationPolicy(threshold=0.8)),
        "clean_text",
        "spans",
    )
    assert actual[0] == (
        "the quo* keeper is [email] today",
        [("term", 4, 10), ("email", 21, 36)],
    )
    assert actual[1][0] == "ask [email] about the quo*, or "
    assert actual[2][0] == ": é quo* [email]"
    assert actual[3][0] == "the quo*, far from [email]"
    assert all(actual[doc_id] == (CORPUS[doc_id], []) for doc_id in range(4, 50))


def test_revealing_terms_can_be_masked_in_all_documents(spark):
    result_df = sanitise(
        documents(spark, CORPUS), SanitisationPolicy(threshold=0.8, everywhere=True)
    )
    assert collect_by_id(result_df, "clean_text")[4] == "a quo* and nobody"


def test_duplicate_documents_do_not_produce_revealing_terms(spark):
    assert (
        find_revealing_terms(documents(spark, [CORPUS[0]] * 5 + CORPUS[5:])).collect()
        == []
    )
