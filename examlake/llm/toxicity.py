"""Toxicity scoring with two Kneser-Ney language models, one toxic and one non-toxic (`ordinary`).

A text's margin is its per-word log-likelihood ratio of the toxic to the non-toxic model. Toxic
text consists mostly of neutral words, so over a full vocabulary, sampling noise would outweigh the
few informative ones. A word therefore gets its own symbol only if it, or one of its prefixes, is
several times more frequent in one class and the difference is statistically significant. All other
words share one symbol and its counts. Both models back off to continuation counts pooled across
the two classes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.llm.blocks import Block, Columns, map_blocks
from examlake.llm.corpus import select_texts
from examlake.llm.hashing import LOW_BYTE_MASKS, sliding_uint64, mix64, hash_spans
from examlake.llm.kneser_ney import (
    KneserNey,
    NgramOrder,
    continuation_counts,
    hash_ngrams,
)
from examlake.llm.ragged import (
    find_in_sorted,
    from_strings,
    parent_indices,
    unique_counts,
    to_lists,
)
from examlake.llm.vocabulary import Terms
from examlake.llm.words import NON_ALPHANUMERIC, split_words
from examlake.sources.scratch import materialize

_STEM_BYTES = (8, 7, 6, 5, 4, 3)
_MIN_CONTRAST = 5
_SHARED_SYMBOL, _START_SYMBOL = 0, 1
_MAX_SAMPLE_FILES = 64
_MARGIN_DECIMALS = 3
_SLOPE_PENALTY = 1e-3


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the training sample, which also bound the model size.

    Texts are sampled in hash order until the `texts` or `text_bytes` limit is reached.
    """

    texts: int = 20_000
    text_bytes: int = 32 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Informative `stems`, their G statistics (`evidence`) and the two language models.

    `slope` and `intercept` map a margin to log-odds.
    """

    stems: np.ndarray
    evidence: np.ndarray
    order: int
    toxic: KneserNey
    ordinary: KneserNey
    slope: float = 0.0
    intercept: float = 0.0

    def margins(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the margin and word count of each text."""
        ngrams, codes, bounds = _extract_ngrams(
            block, self.stems, self.evidence, self.order
        )
        log_ratios = np.log(
            self.toxic.probabilities(ngrams) / self.ordinary.probabilities(ngrams)
        )
        n_words = np.diff(bounds)
        return (
            np.bincount(parent_indices(bounds), log_ratios[codes], len(block))
            / n_words.clip(min=1),
            n_words,
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 2,
    discount: float = 0.75,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train a model on the documents whose `toxic` value in `labels` is 0 or 1.

    Duplicate texts count once, as toxic if any copy is labelled toxic. `order` must be at least 2.
    """
    sample = materialize(_sample_labelled_texts(select_texts(docs), labels, limits))
    class_sizes = dict(sample.groupBy("toxic").count().collect())
    stems, g_stats = _select_informative_stems(
        sample, class_sizes.get(1, 0), class_sizes.get(0, 0)
    )

    def count_ngrams(block: Block) -> Columns:
        ngrams, codes, bounds = _extract_ngrams(block, stems, g_stats, order)
        keys, counts = unique_counts(2 * codes + block["toxic"][parent_indices(bounds)])
        ngram_lists = to_lists(
            ngrams[keys >> 1].ravel(), order * np.arange(len(keys) + 1)
        )
        return keys & 1, ngram_lists, counts

    partial_counts = map_blocks(
        sample, count_ngrams, "toxic long, gram array<long>, count long"
    )
    totals = (
        partial_counts.groupBy("toxic", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    ngrams = totals["gram"].combine_chunks().flatten().to_numpy().reshape(-1, order)
    counts = totals["count"].to_numpy()
    is_toxic = totals["toxic"].to_numpy() == 1
    backoff = NgramOrder.of(*continuation_counts(np.unique(ngrams[:, -2:], axis=0)))
    toxic_lm, non_toxic_lm = (
        KneserNey.fit(
            ngrams[class_mask], counts[class_mask], backoff, len(stems) + 1, discount
        )
        for class_mask in (is_toxic, ~is_toxic)
    )
    return _calibrate(
        ToxicityModel(stems, g_stats, order, toxic_lm, non_toxic_lm), sample
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `margin` and `score`, the probability that it is toxic.

    Null texts and texts with no words score 0, as do all texts if the model was trained without
    toxic examples. Rows with a null id are dropped, duplicate ids keep their greatest text, and
    other columns are ignored.
    """

    def score_block(block: Block) -> Columns:
        margins, n_words = model.margins(block)
        probs = _sigmoid(model.slope * margins + model.intercept)
        return block["doc_id"], margins, probs * (n_words > 0)

    return map_blocks(
        select_texts(docs), score_block, "doc_id long, margin double, score double"
    )


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample distinct labelled texts up to the per-class limits, returning `text` and `toxic`."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    deduped = materialize(
        texts.select(
            "doc_id",
            F.xxhash64("text").alias("draw"),
            F.octet_length("text").alias("n"),
        )
        .join(valid_labels, "doc_id")
        .groupBy("draw", "n")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    class_sizes = dict(deduped.groupBy("toxic").count().collect())

    def sample_class(label: int) -> DataFrame:
        # Hashes are uniform, so the smallest fall below this cutoff and only those need sorting.
        cutoff = (2 * limits.texts + 100) / class_sizes.get(label, 1)
        filtered = deduped.where(
            (F.col("toxic") == label) & (F.col("draw") / 2.0**64 + 0.5 <= cutoff)
        )
        return filtered.orderBy("draw").limit(limits.texts)

    candidates = sample_class(0).union(sample_class(1))
    prior_bytes = F.sum("n").over(Window.partitionBy("toxic").orderBy("draw")) - F.col(
        "n"
    )
    selected = candidates.withColumn("before", prior_bytes).where(
        F.col("before") < limits.text_bytes
    )
    sample = texts.join(F.broadcast(selected.select("doc_id", "toxic")), "doc_id")
    n_partitions = min(
        texts.sparkSession.sparkContext.defaultParallelism, _MAX_SAMPLE_FILES
    )
    return sample.repartition(n_partitions, "doc_id").drop("doc_id")


def _tokenize(block: Block) -> Terms:
    words = split_words(block, NON_ALPHANUMERIC)
    return Terms.of(words.strings(), words.bounds)


def _hash_stems(words: pa.Array) -> np.ndarray:
    """Return one row per word: the full-word hash, then its prefix hashes by decreasing length."""
    data, bounds = from_strings(words)
    word_hashes = hash_spans(data, bounds[:-1], bounds[1:])
    prefixes = sliding_uint64(data)[bounds[:-1]]
    lengths = np.diff(bounds)
    prefix_hashes = (
        np.where(lengths >= n, mix64(prefixes & LOW_BYTE_MASKS[n]), word_hashes)
        for n in _STEM_BYTES
    )
    return np.column_stack([word_hashes, *prefix_hashes]).view(np.int64)


def _select_informative_stems(
    sample: DataFrame, n_toxic: int, n_non_toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted stems whose document frequency differs by class, and their G statistics.

    The threshold approximates the largest statistic expected by chance across all tested stems.
    In a large sample even small differences pass it, so the per-class rates must also differ by a
    factor of at least `_MIN_CONTRAST`.
    """

    def count_docs_per_stem(block: Block) -> Columns:
        words = _tokenize(block)
        row_ids, codes, _ = words.frequencies()
        stem_codes, stems = pd.factorize(_hash_stems(words.distinct).ravel())
        stems_by_word = stem_codes.reshape(-1, 1 + len(_STEM_BYTES))
        pairs, _ = unique_counts(row_ids[:, None] << 32 | stems_by_word[codes])
        keys = 2 * (pairs & 0xFFFFFFFF) + block["toxic"][pairs >> 32]
        return (
            stems,
            *np.bincount(keys, minlength=2 * len(stems)).reshape(-1, 2).T.copy(),
        )

    counts = materialize(
        map_blocks(sample, count_docs_per_stem, "stem long, ordinary long, toxic long")
        .groupBy("stem")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .where("ordinary + toxic > 1")
    )
    with_stem = (F.col("toxic"), F.col("ordinary"))
    without_stem = (n_toxic - with_stem[0], n_non_toxic - with_stem[1])
    null_log_likelihood = _log_likelihood(F.lit(n_toxic), F.lit(n_non_toxic))
    g_stat = 2 * (
        _log_likelihood(*with_stem)
        + _log_likelihood(*without_stem)
        - null_log_likelihood
    )
    scaled_rates = (with_stem[0] * n_non_toxic, with_stem[1] * n_toxic)
    candidates = counts.where(
        F.greatest(*scaled_rates) >= _MIN_CONTRAST * F.least(*scaled_rates)
    )
    scored = candidates.select("stem", g_stat.alias("evidence"))
    selected = scored.where(
        F.col("evidence") > 2 * math.log(counts.count() + 2)
    ).toArrow()
    selected = selected.sort_by("stem")
    return selected["stem"].to_numpy(), selected["evidence"].to_numpy()


def _log_likelihood(*counts: Column) -> Column:
    """Return the log-likelihood of the counts under their empirical distribution."""
    return sum(
        F.when(n > 0, n * F.log(F.try_divide(n, sum(counts)))).otherwise(0)
        for n in counts
    )


def _extract_ngrams(
    block: Block, stems: np.ndarray, g_stats: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the one ending at each word, and the text bounds.

    N-grams consist of symbols, where a word's symbol is its most informative stem.
    """
    words = _tokenize(block)
    stem_ids = find_in_sorted(stems, _hash_stems(words.distinct))
    best_ids = stem_ids[
        np.arange(len(stem_ids)), np.append(g_stats, 0)[stem_ids].argmax(axis=1)
    ]
    symbols = np.append(stems, _SHARED_SYMBOL)[best_ids][words.codes]

    starts = np.arange(len(symbols)) + (order - 1) * parent_indices(words.bounds)
    padded = np.full(len(symbols) + order * len(block), _START_SYMBOL)
    padded[starts + order - 1] = symbols
    windows = sliding_window_view(padded, order)
    codes, keys = pd.factorize(hash_ngrams(windows)[starts])
    start_by_code = np.empty(len(keys), np.int64)
    start_by_code[codes] = starts
    return windows[start_by_code], codes, words.bounds


def _calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Calibrate the model by Platt scaling on the sample's margins and labels."""

    def compute_margins(block: Block) -> Columns:
        return model.margins(block)[0].round(_MARGIN_DECIMALS), block["toxic"]

    scored = map_blocks(sample, compute_margins, "margin double, toxic int")
    histogram = scored.groupBy("margin", "toxic").count().toArrow()
    margins, labels, counts = (column.to_numpy() for column in histogram.columns)
    n_toxic = counts[labels == 1].sum()
    n_non_toxic = counts[labels == 0].sum()
    if not n_toxic:
        return replace(model, intercept=-math.inf)
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)
    )
    slope, intercept = _fit_logistic(margins, targets, counts)
    return replace(model, slope=slope, intercept=intercept)


def _fit_logistic(
    values: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression's slope and intercept by Newton's method with step halving."""
    design = np.column_stack([values, np.ones(len(values))])
    penalty = np.diag([_SLOPE_PENALTY, 0])

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + coefs @ penalty @ coefs / 2
        )

    coefs, improvement = np.zeros(2), math.inf
    while improvement > 1e-9:
        probs = _sigmoid(design @ coefs)
        gradient = design.T @ (counts * (probs - targets)) + penalty @ coefs
        hessian = design.T * (counts * probs * (1 - probs)) @ design + penalty
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        while (improvement := loss(coefs) - loss(coefs - step)) < 0:
            step /= 2
        coefs -= step
    return coefs


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
