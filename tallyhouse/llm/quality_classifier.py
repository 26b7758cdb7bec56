"""Quality scoring with a k-nearest-neighbours (kNN) classifier over latent semantic analysis (LSA) vectors.

Each text is represented as a bag of terms. Every word contributes three: its hash; its form (length and the
character classes of its first and last characters); and the distance to its previous occurrence. The last two
capture writing style in addition to topic. Term weights are projected onto the top singular vectors of the
labelled sample. The training vectors are broadcast, documents are compared against all of them in blocks, and
each document's nearest neighbours vote, weighted by cosine similarity. Documents are never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tallyhouse.llm.batches import apply_text_udf, split_words
from tallyhouse.llm.examples import collect_labelled_sample
from tallyhouse.llm.frames import empty_if_null
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.text_statistics import factorize_per_text

MAX_EXAMPLES = 5000
THRESHOLD = 0.5

# ASCII character classes. All other bytes map to class 0.
_PUNCTUATION = (".,;:", "!?", "\"'()[]-", "#$%&*+/<=>@\\^_`{|}~")
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *_PUNCTUATION,
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(byte) in chars
        )
        for byte in range(256)
    ]
)
# Bin edges for word length (in bytes) and repeat distance (in words). Distance 0 marks a first occurrence.
_WORD_LENGTH_BINS = (2, 4, 12)
_DISTANCE_BINS = (1, 2, 4, 16, 64)

_WORD_FORM_DIMS = (
    len(_CHAR_CLASSES) + 1,
    len(_CHAR_CLASSES) + 1,
    len(_WORD_LENGTH_BINS) + 1,
)
_WORD_TERMS = 2048
_FORM_TERMS = int(np.prod(_WORD_FORM_DIMS))
_DISTANCE_TERMS = len(_DISTANCE_BINS) + 1
_NUM_TERMS = _WORD_TERMS + _FORM_TERMS + _DISTANCE_TERMS
_BLOCK_ROWS = 256
# Similarities within this tolerance are ties, so rounding in the matrix product cannot change the neighbour set.
_TIE_TOLERANCE = 1e-9


class NeighbourModel(NamedTuple):
    """A fitted kNN classifier. Its size depends only on ``max_examples`` and ``dimensions``.

    Attributes:
        projection: Maps term weights to the latent space; includes the inverse document frequencies.
        vectors: L2-normalised latent vectors of the training documents.
        labels: Training labels, 0 or 1.
        neighbours: Number of neighbours that vote (k). Ties with the k-th neighbour are included.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = 48,
    neighbours: int = 5,
) -> NeighbourModel:
    """Fit the LSA projection on the labelled documents and compute their latent vectors.

    Args:
        labels: ``doc_id`` and ``label``, which is 1 for good and 0 for bad. Nulls are ignored.
        max_examples: Maximum number of labelled documents to randomly sample for training.
    """
    sample = collect_labelled_sample(docs, labels, _term_weights, max_examples)
    features = RaggedArray.from_arrow(sample["features"].combine_chunks(), "<f2")
    weights = features.values.reshape(-1, _NUM_TERMS).astype(np.float32)
    idf = 1 + np.log(
        (1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)), dtype=np.float32
    )
    weights *= idf
    basis = _top_singular_vectors(_l2_normalize(weights), dimensions)
    vectors = _l2_normalize((weights @ basis).astype(float))
    return NeighbourModel(
        idf[:, None] * basis.astype(float),
        vectors,
        sample["label"].to_numpy(),
        neighbours,
    )


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the similarity-weighted fraction of neighbours labelled good.

    The score depends only on the text. A text with no similar training example, such as a null or empty one, falls
    back to the mean training label. If the model has no labels, every score is 0.5.
    """
    return docs.select("doc_id", _quality_score(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: NeighbourModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose :func:`score_quality` score is at least ``threshold``."""
    return docs.filter(_quality_score(docs, model) >= threshold)


def _quality_score(docs: DataFrame, model: NeighbourModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        local_model = NeighbourModel(*broadcast_model.value)
        return pa.array(
            np.concatenate(
                [
                    _knn_vote(weights, local_model)
                    for weights in iter_term_weight_blocks(texts)
                ]
            )
        )

    return F.round(apply_text_udf(empty_if_null("text"), score_batch, "double"), 9)


def _knn_vote(weights: np.ndarray, model: NeighbourModel) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(weights), 0.5)
    similarities = _l2_normalize(weights @ model.projection) @ model.vectors.T
    kth_index = max(len(model.labels) - model.neighbours, 0)
    kth_similarity = np.partition(similarities, kth_index, axis=1)[:, kth_index, None]
    rows, neighbour_indices = np.divmod(
        np.flatnonzero(similarities > np.maximum(kth_similarity - _TIE_TOLERANCE, 0)),
        len(model.labels),
    )
    votes = similarities[rows, neighbour_indices]
    positive_votes, total_votes = (
        np.bincount(rows, values, len(weights))
        for values in (votes * model.labels[neighbour_indices], votes)
    )
    return np.divide(
        positive_votes,
        total_votes,
        out=np.full(len(weights), model.labels.mean()),
        where=total_votes > 0,
    )


def _term_weights(text: Column) -> Column:
    """Return the text's term weights, serialized as float16 bytes."""

    def serialize_weights(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for block in iter_term_weight_blocks(texts)
                for row in block.astype("<f2")
            ],
            pa.binary(),
        )

    return apply_text_udf(empty_if_null(text), serialize_weights, "binary")


def iter_term_weight_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield term counts for each block of texts, square-root scaled to keep frequent terms from dominating."""
    for start in range(0, len(texts), _BLOCK_ROWS):
        words, vocabulary = split_words(texts[start : start + _BLOCK_ROWS])
        term_ids = [
            _hash_words(vocabulary)[words.values],
            _word_form_features(vocabulary)[words.values] + _WORD_TERMS,
            _repeat_distance_features(words) + _WORD_TERMS + _FORM_TERMS,
        ]
        flat_indices = (np.stack(term_ids) + words.owners() * _NUM_TERMS).ravel()
        yield np.sqrt(
            np.bincount(flat_indices, minlength=len(words) * _NUM_TERMS).reshape(
                -1, _NUM_TERMS
            )
        )


def _hash_words(words: pa.Array) -> np.ndarray:
    lowercased = pc.ascii_lower(words).cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxh32_intdigest, lowercased), np.int64, len(words))
        % _WORD_TERMS
    )


def _word_form_features(words: pa.Array) -> np.ndarray:
    data = RaggedArray.from_arrow(words)
    first_class = _BYTE_TO_CHAR_CLASS[data.values[data.offsets[:-1]]]
    last_class = _BYTE_TO_CHAR_CLASS[data.values[data.offsets[1:] - 1]]
    return np.ravel_multi_index(
        (first_class, last_class, np.digitize(data.lengths, _WORD_LENGTH_BINS)),
        _WORD_FORM_DIMS,
    )


def _repeat_distance_features(words: RaggedArray) -> np.ndarray:
    """Return each word's binned distance to its previous occurrence in the same text."""
    occurrences = np.sort(
        (factorize_per_text(words) << 32) + np.arange(len(words.values))
    )
    gaps = np.diff(occurrences, prepend=-1 << 32)
    distances = np.empty_like(occurrences)
    distances[occurrences & 0xFFFF_FFFF] = np.where(gaps < len(occurrences), gaps, 0)
    return np.digitize(distances, _DISTANCE_BINS)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in place. All-zero rows are left unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def _top_singular_vectors(matrix: np.ndarray, num_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, by subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * num_components), np.float32
    )
    for _ in range(3):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:num_components].T
    )
