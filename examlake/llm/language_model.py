"""Score texts with a hidden Markov language model trained on the corpus using Baum-Welch.

Texts are split on whitespace and terminated with an end-of-text token. States emit symbols: each
frequent token has its own symbol, and all other tokens are bucketed by their last two bytes. A
token's probability within its symbol is weighted by its count, so the model covers the full
vocabulary while only the per-symbol parameters are shipped to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.llm.blocks import Block, Columns, map_blocks, map_partitions
from examlake.llm.corpus import select_texts
from examlake.llm.hmm import HiddenMarkovModel
from examlake.llm.ragged import from_strings, concat_ranges
from examlake.llm.vocabulary import Terms, count_terms, frequent_terms, sum_over_terms
from examlake.llm.words import WHITE_SPACE, split_words
from examlake.sources.scratch import materialize

# This budget allows at most 62,500 tokens, so symbol ids fit in 16 bits, suffix buckets included.
_FREQUENT_TOKEN_BYTES = 1_000_000
_MIN_FREQUENT_TOKEN_COUNT = 5
_SUFFIX_BUCKETS = 1021
_END_TOKEN = b""


def score_documents(
    docs: DataFrame,
    is_training: Column | None = None,
    num_states: int = 8,
    passes: int = 5,
    max_sequence_length: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Train on the documents matching `is_training` (all by default) and score every document.

    `score` is the log10 probability of the full text under the model, and `base_score` is the same
    under a unigram model with add-one smoothing. `n_tokens` is the text's token count, `n_known`
    the number of those seen in training, and `train_tokens` the total number of training tokens.
    Each of the Baum-Welch `passes` reads every training token, in sequences of at most
    `max_sequence_length` tokens to bound memory use.

    A null or empty text contains only the end-of-text token. With no training documents, both
    models are uniform. Rows with a null id are dropped, duplicate ids are deduplicated by keeping
    the maximum text, and other columns are ignored.
    """
    training_flag = (
        F.lit(True) if is_training is None else F.coalesce(is_training, F.lit(False))
    )
    texts = select_texts(docs, learns=training_flag)
    counts = materialize(count_terms(texts.filter("learns"), _tokenize))
    alphabet = _Alphabet.of(counts)
    vocabulary, symbol_weights = _assign_symbols(counts, alphabet)
    sequences = materialize(_encode_symbol_sequences(texts, alphabet))

    symbol_probs = symbol_weights / symbol_weights.sum()
    model = HiddenMarkovModel.initial(symbol_probs, num_states, seed)
    for _ in range(passes):
        expected = _expected_counts(
            sequences.filter("learns"), model, max_sequence_length
        )
        model = HiddenMarkovModel.from_counts(expected, symbol_probs)

    total, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    log_weight = F.col("log_weight")
    return (
        sum_over_terms(texts, _tokenize, vocabulary, ["known", "log_weight"])
        .join(_score_symbols(sequences, model, symbol_weights), "doc_id")
        .select(
            "doc_id",
            F.col("n_terms").alias("n_tokens"),
            F.col("known").cast("long").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (
                log_weight - F.col("n_terms") * F.log10(F.lit(total + vocab_size + 1))
            ).alias("base_score"),
            (log_weight + F.col("symbol_score")).alias("score"),
        )
    )


def _tokenize(block: Block) -> Terms:
    words = split_words(block, WHITE_SPACE)
    terms = Terms.of(words.strings(), words.bounds)
    return Terms(
        pa.concat_arrays([terms.distinct, pa.array([_END_TOKEN], terms.distinct.type)]),
        np.insert(terms.codes, terms.bounds[1:], len(terms.distinct)),
        terms.bounds + np.arange(len(terms.bounds)),
    )


@dataclass(frozen=True)
class _Alphabet:
    """Maps tokens to symbol ids: suffix buckets first, followed by the `frequent` tokens."""

    frequent: pa.Array

    @classmethod
    def of(cls, counts: DataFrame) -> _Alphabet:
        top_terms = frequent_terms(counts, _FREQUENT_TOKEN_BYTES)
        top_terms = top_terms.filter(
            pc.field("count") >= _MIN_FREQUENT_TOKEN_COUNT
        ).sort_by("term")
        return cls(top_terms["term"].combine_chunks())

    def __len__(self) -> int:
        return _SUFFIX_BUCKETS + len(self.frequent)

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        data, bounds = from_strings(tokens)
        padded = np.pad(data, (2, 0)).astype(np.int32)
        lengths = np.diff(bounds)
        suffix = padded[bounds[1:]] * (lengths > 1) * 256 + padded[bounds[1:] + 1] * (
            lengths > 0
        )
        index = (
            pc.index_in(tokens.cast(self.frequent.type), self.frequent)
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            index < 0, suffix % _SUFFIX_BUCKETS, _SUFFIX_BUCKETS + index
        ).astype(np.uint16)


def _assign_symbols(
    counts: DataFrame, alphabet: _Alphabet
) -> tuple[DataFrame, np.ndarray]:
    """Return the vocabulary with token weights (count plus one) and the total weight per symbol.

    Each suffix bucket reserves a weight of one for out-of-vocabulary tokens.
    """

    def sum_weights(block: Block) -> Columns:
        weights = np.bincount(alphabet.symbols(block.rows["text"]), block["count"] + 1)
        return np.flatnonzero(weights), weights[weights > 0]

    partial_sums = map_blocks(
        counts.toDF("text", "count"), sum_weights, "symbol long, mass double"
    )
    totals = partial_sums.groupBy("symbol").agg(F.sum("mass").alias("mass")).toArrow()
    weights = (np.arange(len(alphabet)) < _SUFFIX_BUCKETS).astype(float)
    weights[totals["symbol"].to_numpy()] += totals["mass"].to_numpy()
    return (
        counts.withColumns(
            {"known": F.lit(1), "log_weight": F.log10(F.col("count") + 1)}
        ),
        weights,
    )


def _encode_symbol_sequences(texts: DataFrame, alphabet: _Alphabet) -> DataFrame:
    """Replace each document's `text` with its symbol ids, packed as two bytes per token."""

    def encode_block(block: Block) -> Columns:
        tokens = _tokenize(block)
        symbols = alphabet.symbols(tokens.distinct)[tokens.codes]
        packed = [
            sequence.tobytes() for sequence in np.split(symbols, tokens.bounds[1:-1])
        ]
        return block["doc_id"], block["learns"], packed

    return map_blocks(texts, encode_block, "doc_id long, learns boolean, text binary")


def _expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel, max_sequence_length: int
) -> np.ndarray:
    """Run the E-step, pre-aggregating counts within each partition before summing in Spark."""
    num_states = len(model.start)
    shape = (1 + num_states + len(model.emission), num_states)

    def count_partition(blocks: Iterator[Block]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for block in blocks:
            symbols = block.data.view(np.uint16)
            starts = np.flatnonzero(
                concat_ranges(0, np.diff(block.bounds) // 2) % max_sequence_length == 0
            )
            total += model.expected_counts(symbols, np.append(starts, len(symbols)))
        yield np.flatnonzero(total), total[total != 0]

    partial_counts = map_partitions(
        sequences.select("text"), count_partition, "cell long, count double"
    )
    cells = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(shape)
    counts.flat[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    return counts


def _score_symbols(
    sequences: DataFrame, model: HiddenMarkovModel, weights: np.ndarray
) -> DataFrame:
    """Return each document's log10 symbol likelihood minus the log10 weights of its symbols."""
    log_weights = np.log10(weights)

    def score_block(block: Block) -> Columns:
        symbols = block.data.view(np.uint16)
        bounds = block.bounds // 2
        log_normalizer = np.add.reduceat(log_weights[symbols], bounds[:-1])
        return (
            block["doc_id"],
            model.log10_likelihoods(symbols, bounds) - log_normalizer,
        )

    return map_blocks(
        sequences.drop("learns"),
        score_block,
        "doc_id long, symbol_score double",
        4 << 20,
    )
