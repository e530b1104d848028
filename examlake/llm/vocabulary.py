"""Count the terms in a corpus and join documents to the resulting vocabulary table.

Term frequencies are heavily skewed, so the join is split in two. Frequent terms, which are few by
the pigeonhole principle, are sent to every task for a map-side join. Only rare terms are shuffled,
and none of them is frequent enough to skew a partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.blocks import Block, Columns, map_blocks
from examlake.llm.ragged import parent_indices, unique_counts

FREQUENT_TERM_BYTES = 64 << 20

_BYTES_PER_ENTRY = 16
_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class Terms:
    """A block's dictionary-encoded terms: `codes` index `distinct`, `bounds` delimit each text."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, terms: pa.Array, bounds: np.ndarray) -> Terms:
        """Dictionary-encode terms given in order of occurrence."""
        encoded = terms.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, term code and count of each distinct (text, term) pair."""
        pairs, counts = unique_counts(parent_indices(self.bounds) << 32 | self.codes)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


Splitter = Callable[[Block], Terms]


def count_terms(texts: DataFrame, split: Splitter) -> DataFrame:
    """Return each distinct `term`, as binary, with its occurrence `count`."""

    def count(block: Block) -> Columns:
        terms = split(block)
        return terms.distinct, np.bincount(terms.codes, minlength=len(terms.distinct))

    partial_counts = map_blocks(
        texts.select("text"), count, "term binary, count long", _BLOCK_BYTES
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def frequent_terms(vocabulary: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the rows whose term fits in its frequency-proportional share of `max_bytes`.

    The shares sum to one, so the terms plus 16 bytes of overhead each never exceed `max_bytes`.
    """
    total = vocabulary.agg(F.sum("count")).first()[0] or 1
    byte_budget = F.col("count") * (max_bytes / total)
    return vocabulary.filter(
        byte_budget >= F.length("term") + _BYTES_PER_ENTRY
    ).toArrow()


def sum_over_terms(
    texts: DataFrame, split: Splitter, vocabulary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each document's `n_bytes`, `n_terms` and the sums of `columns` over its terms.

    `vocabulary` is a materialized table with `term`, `count` and `columns`. Sums are doubles, and
    out-of-vocabulary terms contribute nothing to them.
    """
    frequent = frequent_terms(
        vocabulary.select("term", "count", *columns), FREQUENT_TERM_BYTES
    )

    def join_frequent(block: Block) -> Columns:
        """Emit one row of partial sums per text, then one row per unmatched (text, term) pair."""
        terms = split(block)
        distinct = terms.distinct.cast(pa.binary())
        row_ids, codes, counts = terms.frequencies()
        indices = (
            pc.index_in(distinct, frequent["term"]).fill_null(-1).to_numpy()[codes]
        )
        is_rare, is_frequent = indices < 0, indices >= 0
        weights = (
            counts[is_frequent] * frequent[name].to_numpy()[indices[is_frequent]]
            for name in columns
        )
        totals = [np.diff(block.bounds), np.diff(terms.bounds)]
        totals += [
            np.bincount(row_ids[is_frequent], weight, len(block)) for weight in weights
        ]
        # Partial-sum rows have zero frequency, so any join key works. Using the id avoids skew.
        placeholder_terms = block.rows["doc_id"].cast(pa.string()).cast(pa.binary())
        return (
            np.concatenate([block["doc_id"], block["doc_id"][row_ids[is_rare]]]),
            pa.concat_arrays([placeholder_terms, distinct.take(codes[is_rare])]),
            np.pad(counts[is_rare], (len(block), 0)),
            pa.concat_arrays(
                [
                    pa.array(
                        list(np.column_stack(totals).astype(float)),
                        pa.list_(pa.float64()),
                    ),
                    pa.nulls(is_rare.sum(), pa.list_(pa.float64())),
                ]
            ),
        )

    schema = "doc_id long, term binary, frequency long, totals array<double>"
    frequencies = map_blocks(
        texts.select("doc_id", "text"), join_frequent, schema, _BLOCK_BYTES
    )
    n_bytes, n_terms, *frequent_sums = (
        F.sum(F.col("totals")[i]) for i in range(2 + len(columns))
    )
    rare_sums = (
        F.coalesce(F.sum(F.col("frequency") * F.col(name)), F.lit(0))
        for name in columns
    )
    return (
        frequencies.join(
            vocabulary.select("term", *columns).hint("merge"), "term", "left"
        )
        .groupBy("doc_id")
        .agg(
            n_bytes.cast("long").alias("n_bytes"),
            n_terms.cast("long").alias("n_terms"),
            *(
                (a + b).alias(name)
                for name, a, b in zip(columns, frequent_sums, rare_sums)
            ),
        )
    )
