"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.blocks import Block, Columns, make_block, map_blocks, map_partitions
from examlake.llm.corpus import select_utf8_texts
from examlake.llm.ragged import unique_counts

UNDETERMINED = "und"

# Maximum size of the likelihood matrix. Above 32 languages, the bucket count is halved until it fits.
MAX_CELLS = 1 << 23

_MAX_BUCKET_BITS = 18
_BLOCK_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NEW_TEXT, _SPACE = 1, ord(" ")
_LETTERS_ONLY = bytes(
    code if code >= 0x80 or chr(code).isalpha() else _SPACE for code in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language priors and per-language bucket likelihoods, as natural logarithms."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_gram: int


def train_language_model(
    docs: DataFrame, max_ngram: int = 3, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the n-gram counts of texts with a non-null `lang`, using additive `smoothing`."""
    labelled = select_utf8_texts(docs, lang=F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    languages = list(doc_counts)
    bits = min(_MAX_BUCKET_BITS, (MAX_CELLS // max(len(languages), 1)).bit_length() - 1)

    def count_ngrams(blocks: Iterator[Block]) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(1 << bits, np.int64))
        for block in blocks:
            for language in block.rows["lang"].unique():
                texts = block.rows["text"].filter(
                    pc.equal(block.rows["lang"], language)
                )
                _, buckets = _bucket_ngrams(make_block(texts), max_ngram, bits)
                totals[language.as_py()] += np.bincount(buckets, minlength=1 << bits)
        for language, counts in totals.items():
            bucket_ids = np.flatnonzero(counts)
            yield (languages.index(language) << bits) + bucket_ids, counts[bucket_ids]

    partial_counts = map_partitions(
        labelled.drop("doc_id"), count_ngrams, "cell long, count long", 1 << 19
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.full((len(languages), 1 << bits), smoothing)
    counts.flat[cell_counts["cell"].to_numpy()] += cell_counts["count"].to_numpy()
    priors = np.array(list(doc_counts.values()), float)
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        languages, np.log(priors / priors.sum()), log_likelihoods, max_ngram
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's most likely language `lang_pred` and its posterior probability `score`.

    Ties are broken alphabetically. Texts that are null or contain no letters get `und` with a score
    of 0, as do all texts if the model has no languages. Rows with a null id are dropped, duplicate
    ids keep their greatest text, and other columns are ignored.
    """
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors
    max_ngram = model.longest_gram
    bits = model.log_likelihoods.shape[1].bit_length() - 1

    def predict(block: Block) -> Columns:
        label_ids = np.full(len(block), -1)
        score = np.zeros(len(block))
        if len(log_priors):
            # Build a sparse document-by-bucket count matrix. Padding ensures no row is empty.
            doc_indices, buckets = _bucket_ngrams(block, max_ngram, bits)
            cells, counts = unique_counts(doc_indices << bits | buckets)
            row_starts = np.searchsorted(cells >> bits, np.arange(len(block)))
            bucket_ids = (cells & ((1 << bits) - 1)).astype(np.intp)
            sums = [
                np.add.reduceat(weights[bucket_ids] * counts, row_starts)
                for weights in weights_bc.value
            ]
            log_joint = np.column_stack(sums) + log_priors
            label_ids = log_joint.argmax(axis=1)
            score = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
                axis=1
            )
        has_letters = np.asarray(pc.match_substring_regex(block.rows["text"], r"\pL"))
        return (
            block["doc_id"],
            labels[np.where(has_letters, label_ids, -1)],
            score * has_letters,
        )

    schema = "doc_id long, lang_pred string, score double"
    return map_blocks(select_utf8_texts(docs), predict, schema, _BLOCK_BYTES)


def _bucket_ngrams(
    block: Block, max_ngram: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's document index and hash bucket, with one space around and between words."""
    pad_positions = np.repeat(block.bounds, 2)[1:-1]
    letters = np.frombuffer(block.data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    padded = np.insert(letters, pad_positions, np.tile([_NEW_TEXT, _SPACE], len(block)))
    code_points = np.frombuffer(
        padded.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    code_points = code_points[
        (code_points != _SPACE) | (np.roll(code_points, 1) > _SPACE)
    ]
    doc_indices = np.cumsum(code_points == _NEW_TEXT, dtype=np.uint32) - np.uint32(1)
    code_points = np.maximum(code_points, _SPACE)

    results = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(max_ngram):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        in_same_doc = doc_indices[offset:] == doc_indices[: len(hashes)]
        results.append(
            (doc_indices[offset:][in_same_doc], (hashes >> (32 - bits))[in_same_doc])
        )
    return tuple(np.concatenate(parts) for parts in zip(*results))
