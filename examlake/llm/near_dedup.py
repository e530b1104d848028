"""Cluster near-duplicate documents using circulant MinHash, LSH and exact Jaccard similarity.

Documents whose signatures match in a band share an LSH bucket. A single bucket can hold a third of
the corpus, so its pairs are never enumerated. Instead:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each document is compared with the hubs (most representative members) of its buckets. This
   connects almost all of a near-duplicate cluster in linear time.
3. Buckets that still span multiple components are resolved exactly by prefix filtering. Documents
   are only paired on their rarest shingles, which excludes boilerplate and common passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.llm.blocks import Block, Columns, map_blocks
from examlake.llm.corpus import select_texts
from examlake.llm.minhash import PARITY_WORDS, shingle_sets, sketch_documents
from examlake.operators.components import component_stars
from examlake.operators.sieve import bloom_semi_join
from examlake.operators.skew import (
    find_hot_keys,
    lookup_join,
    salted_join,
    tiled_join,
    tile_counts,
)
from examlake.sources.scratch import materialize

_MAX_HUB_CANDIDATES = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle `width` in words and the minimum Jaccard similarity in `percent`."""

    width: int = 5
    percent: int = 75

    def is_met(
        self, overlap: Column | int, size: Column | int, other_size: Column | int
    ) -> Column:
        """Check whether sets of the given sizes sharing `overlap` members meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def holds(self, text: bytes, other_text: bytes) -> bool:
        """Check whether two texts meet the threshold, comparing actual words rather than hashes."""
        left = self._shingles(text)
        right = self._shingles(other_text)
        return self.is_met(len(left & right), len(left), len(right))

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bands: int = 40,
    band_rows: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates, returning `n_shingles`, `component_id` and `kept` per document.

    `component_id` is the smallest id in the connected component, and `kept` flags that document.

    Texts are split on whitespace and ASCII-lowercased. A text shorter than the shingle width forms
    one shingle; a null or blank text has none and never matches. There are no false positives.
    A pair with similarity `s` is missed with probability `(1 - s ** band_rows) ** bands`: by
    default one in four million at the inclusive threshold of 0.75, and one in a billion at 0.8.

    Rows with a null id are dropped, duplicate ids are deduplicated by keeping the maximum text,
    and other columns are ignored.
    """
    texts = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    sketches = materialize(
        sketch_documents(texts, similarity.width, bands, band_rows, seed)
    )
    grouped = _group_equal_sets(sketches)
    members = _shared_bucket_members(
        grouped.filter("doc_id = component_id AND size > 0")
    )
    set_stats = materialize(
        bloom_semi_join(sketches, members, "doc_id").select("doc_id", "size", "parity")
    )

    hub_roots = _find_component_roots(
        _verify_pairs(
            _find_hub_pairs(members, set_stats, similarity), texts, similarity
        )
    )
    unresolved_docs = materialize(_find_mixed_bucket_documents(members, hub_roots))
    postings = materialize(
        _build_prefix_postings(unresolved_docs, texts, set_stats, similarity)
    )
    merged_roots = _find_component_roots(
        _verify_pairs(
            _find_cross_component_pairs(postings, similarity), texts, similarity
        )
    )

    labelled = grouped.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )
    labelled = _relabel_components(
        _relabel_components(labelled, hub_roots), merged_roots
    )
    return labelled.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _group_equal_sets(sketches: DataFrame) -> DataFrame:
    """Add `component_id`: the smallest id with the same shingle set, or `doc_id` if it is empty."""
    duplicate_groups = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("component_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = lookup_join(
        sketches, materialize(duplicate_groups.drop("copies")), ["digest"]
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _shared_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return `doc_id`, `bucket` and bucket size (`crowd`) for buckets with multiple documents."""
    entries = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    return materialize(_join_sparse(entries, materialize(shared_buckets), "bucket"))


def _find_hub_pairs(
    members: DataFrame, set_stats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each document with the top hubs of its buckets that pass the size and parity filter.

    A bucket's hub is the member with the largest total bucket size across all bands. Among edited
    copies, this is the one closest to the original and therefore similar to most of the others.
    """
    hub_score = F.sum("crowd").over(Window.partitionBy("doc_id"))
    hubs = (
        members.select(
            "bucket", F.struct(hub_score.alias("company"), "doc_id").alias("hub")
        )
        .groupBy("bucket")
        .agg(F.max("hub").alias("hub"))
        .select("bucket", "hub.company", F.col("hub.doc_id").alias("other_id"))
    )
    candidates = salted_join(
        members, hubs, ["bucket"], find_hot_keys(members, ["bucket"]), "inner"
    )
    candidates = candidates.filter("doc_id != other_id").select(
        "doc_id", "other_id", "company"
    )
    pairs = _join_both_sides(materialize(candidates.distinct()), set_stats)
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("company"), "other_id")
    )
    return (
        pairs.filter(_passes_size_and_parity_filter(similarity))
        .select("doc_id", "other_id", rank.alias("place"))
        .filter(F.col("place") <= _MAX_HUB_CANDIDATES)
        .select("doc_id", "other_id", F.array("doc_id", "other_id").alias("ends"))
    )


def _find_mixed_bucket_documents(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return `doc_id` and `component_id` for documents in buckets that span multiple components."""
    labelled = _relabel_components(
        members.withColumn("component_id", F.col("doc_id")), components
    )
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg(_has_multiple_components())
        .filter("mixed")
        .drop("mixed")
    )
    matched = salted_join(
        labelled, mixed_buckets, ["bucket"], find_hot_keys(members, ["bucket"]), "inner"
    )
    return matched.select("doc_id", "component_id").distinct()


def _build_prefix_postings(
    documents: DataFrame,
    texts: DataFrame,
    set_stats: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build an inverted index of the shingles that could be the rarest one a similar pair shares.

    Only shingles that occur in multiple components are considered. `reach` counts the document's
    shingles that are at least as frequent as this one, an upper bound on such a pair's overlap.
    """

    def hash_shingles(block: Block) -> Columns:
        return (
            block["doc_id"],
            block["component_id"],
            shingle_sets(block, similarity.width),
        )

    candidate_texts = bloom_semi_join(texts, documents, "doc_id").join(
        documents.hint("merge"), "doc_id"
    )
    schema = "doc_id long, component_id long, set array<long>"
    sets = materialize(map_blocks(candidate_texts, hash_shingles, schema))
    shingles = sets.select("doc_id", "component_id", F.explode("set").alias("shingle"))
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), _has_multiple_components()
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    return (
        _join_sparse(
            shingles,
            materialize(shingle_stats.filter("mixed").drop("mixed")),
            "shingle",
        )
        .withColumn("reach", F.row_number().over(frequency_window).cast("long"))
        .join(set_stats.hint("merge"), "doc_id")
        .filter(similarity.is_met(F.col("reach"), F.col("size"), F.col("reach")))
        .drop("holders")
    )


def _find_cross_component_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find cross-component candidate pairs that share a rare shingle and pass all exact bounds.

    For each shingle, the component with the most postings appears only on the right side of the
    join, so it is never joined with itself.
    """
    component_stats = postings.groupBy("shingle", "component_id").agg(
        F.count("*").alias("holders"), F.min("size").alias("smallest")
    )
    doc_count = F.sum("holders")
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max_by("component_id", "holders").alias("main_component"),
        F.min("smallest").alias("smallest"),
        tile_counts(doc_count - F.max("holders"), doc_count).alias("tiles"),
        _has_multiple_components(),
    )
    candidates = materialize(
        _join_sparse(
            postings,
            materialize(shingle_stats.filter("mixed").drop("mixed")),
            "shingle",
        ).filter(similarity.is_met(F.col("reach"), F.col("size"), F.col("smallest")))
    )
    filter_columns = ("component_id", "reach", "size", "parity")
    right = candidates.select(
        "shingle",
        "tiles",
        F.col("doc_id").alias("other_id"),
        *(F.col(name).alias(f"other_{name}") for name in filter_columns),
    )
    component = F.col("component_id")
    other_component = F.col("other_component_id")
    max_overlap = F.least("reach", "other_reach")
    return (
        tiled_join(
            candidates.filter(component != F.col("main_component")), right, ["shingle"]
        )
        .filter(
            (other_component == F.col("main_component")) | (component < other_component)
        )
        .filter(similarity.is_met(max_overlap, F.col("size"), F.col("other_size")))
        .filter(_passes_size_and_parity_filter(similarity))
        .select("doc_id", "other_id", F.array(component, other_component).alias("ends"))
        .distinct()
    )


def _passes_size_and_parity_filter(similarity: SimilarityConfig) -> Column:
    """Return a predicate that is false only when set sizes and parities rule out a match."""
    size = F.col("size")
    other_size = F.col("other_size")
    hamming_distance = sum(
        F.bit_count(F.col("parity")[word].bitwiseXOR(F.col("other_parity")[word]))
        for word in range(PARITY_WORDS)
    )
    max_overlap = F.least(
        size, other_size, F.shiftright(size + other_size - hamming_distance, 1)
    )
    return similarity.is_met(max_overlap, size, other_size)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the edges (`ends`) of the pairs whose full texts meet the similarity threshold."""

    def verify_block(block: Block) -> Columns:
        columns = (block.rows[name].to_pylist() for name in ("text", "other_text"))
        return [
            block.rows["ends"].filter(
                np.fromiter(map(similarity.holds, *columns), bool)
            )
        ]

    with_texts = _join_both_sides(materialize(pairs), texts).select(
        "ends", "text", "other_text"
    )
    return map_blocks(with_texts, verify_block, "ends array<long>")


def _join_both_sides(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join materialized pairs to `lookup` on `doc_id`, then on `other_id` with prefix `other_`."""
    other_lookup = lookup.toDF(
        "other_id", *(f"other_{name}" for name in lookup.columns[1:])
    )
    joined = pairs.join(
        bloom_semi_join(lookup, pairs, "doc_id").hint("merge"), "doc_id"
    )
    is_hot = find_hot_keys(pairs, ["other_id"])
    return salted_join(
        joined,
        bloom_semi_join(other_lookup, pairs, "other_id"),
        ["other_id"],
        is_hot,
        "inner",
    )


def _join_sparse(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join `df` to a materialized lookup table that matches few of its rows."""
    return salted_join(
        bloom_semi_join(df, lookup, key),
        lookup,
        [key],
        find_hot_keys(df, [key]),
        "inner",
    )


def _has_multiple_components() -> Column:
    return (F.min("component_id") != F.max("component_id")).alias("mixed")


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `component_id` to its `root`, the smallest id it is connected to."""
    endpoints = edges.select(*(F.col("ends")[i].alias(f"end_{i}") for i in range(2)))
    return component_stars(endpoints).toDF("component_id", "root")


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components, ["component_id"])
    return joined.withColumn("component_id", F.coalesce("root", "component_id")).drop(
        "root"
    )
