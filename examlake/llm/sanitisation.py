"""Redact PII and the terms from which it could be inferred.

See Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization",
2016. An entity `c` has information content `-log P(c)`, of which a term `t` reveals the pointwise
mutual information (PMI) `log(P(c, t) / (P(c) P(t)))`. The fraction revealed is the term's
disclosure: 1 if the term only occurs near the entity, and 0 if the two are independent.
Probabilities are estimated as fractions of all documents.

A term is a word or its generalisation, a stem of the first three characters followed by `*`.
"""

from __future__ import annotations

import bisect
import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.blocks import Block, Columns, map_blocks, map_partitions
from examlake.llm.corpus import select_utf8_texts
from examlake.llm.hashing import hash_spans
from examlake.llm.personal_data import PII_PREFILTER_PATTERN, Span, find_personal_data
from examlake.llm.ragged import from_strings, unique_counts
from examlake.llm.vocabulary import Terms
from examlake.llm.words import NON_ALPHANUMERIC, split_words
from examlake.operators.sieve import attach, build_bloom_filter, bloom_semi_join
from examlake.operators.skew import lookup_join
from examlake.sources.scratch import materialize

NAME, TERM = "name", "term"

_STEM_CHARACTERS = 3
_WORD_PATTERN = re.compile(f"[^{re.escape(NON_ALPHANUMERIC.decode())}]+")
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configures which entities are protected and when a term is considered revealing.

    Entities are all detected addresses and numbers, plus any `names`. A term co-occurs with an
    entity if it is within `reach` words on either side. It is revealing if it co-occurs in at least
    `fewest_texts` distinct texts with a disclosure of at least `threshold`. Revealing terms are
    redacted in documents that contain an entity, or in all documents if `everywhere` is set.
    """

    names: Sequence[str] = ()
    reach: int = 10
    fewest_texts: int = 2
    threshold: float = 0.75
    everywhere: bool = False


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each document's redacted `spans` (`kind`, `start`, `end`) and its `clean_text`.

    Spans use code point offsets and are sorted by start. An entity is replaced by its kind in
    brackets. Overlapping entities are all listed but share the first one's placeholder. A revealing
    word is replaced by its generalisation, or removed if that is also revealing.

    Null texts are treated as empty. Rows with a null id are dropped, duplicate ids are deduplicated
    by keeping the maximum text, and other columns are ignored.
    """
    texts = select_utf8_texts(docs)
    mentions = materialize(_extract_mentions(texts, policy))
    revealing_terms = materialize(
        _find_revealing_terms(texts, mentions, policy).select("term")
    )
    term_filter = _build_term_filter(revealing_terms)

    def extract_candidate_terms(block: Block) -> Columns:
        doc_indices, codes, terms = _distinct_terms(block)
        is_candidate = np.isin(codes, term_filter(terms))
        return block["doc_id"][doc_indices[is_candidate]], terms.take(
            codes[is_candidate]
        )

    target_texts = (
        texts if policy.everywhere else bloom_semi_join(texts, mentions, "doc_id")
    )
    terms = map_blocks(
        target_texts, extract_candidate_terms, "doc_id long, term string"
    )
    terms_to_redact = (
        lookup_join(materialize(terms), revealing_terms, ["term"], "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_list("term").alias("revealing"))
    )
    return map_blocks(
        attach(texts, materialize(terms_to_redact), "doc_id"),
        lambda block: _sanitise_block(block, policy),
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>, clean_text string",
    )


def find_revealing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each `term` that `sanitise` would redact and its maximum `disclosure` of any entity."""
    texts = select_utf8_texts(docs)
    return _find_revealing_terms(
        texts, materialize(_extract_mentions(texts, policy)), policy
    )


def _find_revealing_terms(
    texts: DataFrame, mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    entities = mentions.groupBy("entity").agg(F.count("*").alias("with_entity"))
    entities = materialize(entities.filter(F.col("with_entity") >= policy.fewest_texts))
    cooccurrences = materialize(
        lookup_join(mentions, entities, ["entity"], "inner")
        .withColumn("term", F.explode("terms"))
        .groupBy("entity", "with_entity", "term")
        .agg(
            F.count("*").alias("together"),
            F.count_distinct("version").alias("versions"),
        )
        .filter(F.col("versions") >= policy.fewest_texts)
    )
    doc_frequencies = _document_frequencies(texts, cooccurrences)
    information_content = F.log(texts.count() / F.col("with_entity"))
    pmi = information_content + F.log(F.col("together") / F.col("with_term"))
    return (
        lookup_join(cooccurrences, materialize(doc_frequencies), ["term"], "inner")
        .groupBy("term")
        .agg(F.max(F.try_divide(pmi, information_content)).alias("disclosure"))
        .filter(F.col("disclosure") >= policy.threshold)
    )


def _document_frequencies(texts: DataFrame, target_terms: DataFrame) -> DataFrame:
    """Compute each target term's document frequency (`with_term`), pre-aggregating per partition.

    The result may include a few extra terms due to Bloom filter false positives.
    """
    term_filter = _build_term_filter(target_terms)

    def count_partition(blocks: Iterator[Block]) -> Iterator[Columns]:
        totals = Counter()
        for block in blocks:
            _, codes, terms = _distinct_terms(block)
            indices = term_filter(terms)
            totals.update(
                dict(zip(terms.take(indices).to_pylist(), np.bincount(codes)[indices]))
            )
        yield list(totals), list(totals.values())

    partial_counts = map_partitions(
        texts.select("text"), count_partition, "term string, n long", 2 << 20
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias("with_term"))


def _build_term_filter(terms: DataFrame) -> Callable[[pa.Array], np.ndarray]:
    """Build a task-side Bloom filter on `terms` that returns the indices of possible matches."""

    def hash_terms(values: pa.Array) -> np.ndarray:
        data, bounds = from_strings(values)
        return hash_spans(data, bounds[:-1], bounds[1:]).view(np.int64)

    texts = terms.select(F.col("term").alias("text"))
    hashes = map_blocks(
        texts, lambda block: [hash_terms(block.rows["text"])], "hash long"
    )
    bloom_filter = build_bloom_filter(hashes, "hash")
    return lambda values: bloom_filter(hash_terms(values))


def _extract_mentions(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return one row per document and entity, with text and entity digests and context terms."""

    def list_mentions(block: Block) -> Columns:
        rows, doc_ids = [], block["doc_id"].tolist()
        for row, text, spans in _iter_documents_with_entities(block, policy):
            words, context_terms = _words_outside_spans(text, spans), defaultdict(set)
            for kind, start, end in spans:
                position = bisect.bisect(words, start, key=re.Match.start)
                context = words[
                    max(position - policy.reach, 0) : position + policy.reach
                ]
                context_terms[_entity_digest(kind, text[start:end])].update(
                    *map(_word_and_stem, context)
                )
            text_digest = xxhash.xxh3_64_digest(text.encode())
            rows += [
                (doc_ids[row], text_digest, entity, list(terms))
                for entity, terms in context_terms.items()
            ]
        return [[row[i] for row in rows] for i in range(4)]

    schema = "doc_id long, version binary, entity binary, terms array<string>"
    return map_blocks(texts, list_mentions, schema)


def _entity_digest(kind: str, raw_value: str) -> bytes:
    """Hash an entity, ignoring case and the formatting of card and phone numbers."""
    normalised = (
        re.sub("[^0-9]", "", raw_value)
        if kind in ("card", "phone")
        else raw_value.lower()
    )
    return xxhash.xxh3_128_digest(f"{kind}:{normalised}".encode())


def _iter_documents_with_entities(
    block: Block, policy: SanitisationPolicy
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and entity spans of each document that contains an entity."""
    texts = block.rows["text"]
    names_pattern = "|".join(
        map(re.escape, sorted(filter(None, policy.names), key=len, reverse=True))
    )
    is_candidate = np.asarray(
        pc.match_substring_regex(texts, "." if names_pattern else PII_PREFILTER_PATTERN)
    )
    for row in np.flatnonzero(is_candidate).tolist():
        text = texts[row].as_py()
        spans = find_personal_data(text)
        if names_pattern:
            name_matches = re.finditer(
                rf"(?<!\w)(?:{names_pattern})(?!\w)", text, re.IGNORECASE
            )
            spans = _sort_by_start(
                [*spans, *((NAME, *match.span()) for match in name_matches)]
            )
        if spans:
            yield row, text, spans


def _words_outside_spans(text: str, spans: list[Span]) -> list[re.Match]:
    blanks = [
        (start, end, " " * (end - start)) for _, start, end in _merge_overlapping(spans)
    ]
    return list(_WORD_PATTERN.finditer(_apply_edits(text, blanks)))


def _word_and_stem(word: re.Match) -> tuple[str, str]:
    """Return the lowercased word and its stem. A short word is its own stem."""
    term = word[0].translate(_LOWER_CASE)
    return term, f"{term[:_STEM_CHARACTERS]}*" if len(term) > _STEM_CHARACTERS else term


def _distinct_terms(block: Block) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the distinct (document, term) pairs as two index arrays, plus the term dictionary.

    The terms match those produced by `_word_and_stem`.
    """
    tokens = split_words(block, NON_ALPHANUMERIC)
    words = Terms.of(tokens.strings(), tokens.bounds)
    vocabulary = words.distinct.cast(pa.string())
    stems = pc.utf8_replace_slice(vocabulary, _STEM_CHARACTERS, len(block.data), "*")
    stems = pc.if_else(
        pc.greater(pc.utf8_length(vocabulary), _STEM_CHARACTERS), stems, vocabulary
    )
    terms = pa.concat_arrays([vocabulary, stems]).dictionary_encode()
    doc_indices, codes, _ = words.frequencies()
    pairs, _ = unique_counts(
        doc_indices << 32 | terms.indices.to_numpy().reshape(2, -1)[:, codes]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, terms.dictionary


def _sanitise_block(block: Block, policy: SanitisationPolicy) -> Columns:
    texts = block.rows["text"]
    revealing_terms = block.rows["revealing"].to_pylist()
    entities = {
        row: spans for row, _, spans in _iter_documents_with_entities(block, policy)
    }
    redacted_spans = [[] for _ in revealing_terms]
    clean_texts = [None] * len(block)
    for row, terms in enumerate(revealing_terms):
        if row in entities or (terms and policy.everywhere):
            text, spans = texts[row].as_py(), entities.get(row, [])
            redacted_spans[row], clean_texts[row] = _sanitise_text(
                text, spans, set(terms or ())
            )
    return (
        block["doc_id"],
        redacted_spans,
        pc.coalesce(pa.array(clean_texts, texts.type), texts),
    )


def _sanitise_text(
    text: str, entities: list[Span], revealing_terms: set[str]
) -> tuple[list[Span], str]:
    word_edits = []
    for word in _words_outside_spans(text, entities) if revealing_terms else ():
        term, stem = _word_and_stem(word)
        if stem in revealing_terms:
            word_edits.append((*word.span(), ""))
        elif term in revealing_terms:
            word_edits.append((*word.span(), stem))
    entity_edits = [
        (start, end, f"[{kind}]") for kind, start, end in _merge_overlapping(entities)
    ]
    spans = _sort_by_start(
        [*entities, *((TERM, start, end) for start, end, _ in word_edits)]
    )
    return spans, _apply_edits(text, sorted(entity_edits + word_edits))


def _sort_by_start(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: span[1])


def _merge_overlapping(spans: list[Span]) -> list[Span]:
    merged = []
    for kind, start, end in spans:
        if merged and start < merged[-1][2]:
            kind, start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((kind, start, end))
    return merged


def _apply_edits(text: str, edits: list[tuple[int, int, str]]) -> str:
    """Apply sorted, non-overlapping `(start, end, replacement)` edits to the text."""
    parts, prev_end = [], 0
    for start, end, replacement in edits:
        parts += [text[prev_end:start], replacement]
        prev_end = end
    return "".join([*parts, text[prev_end:]])
