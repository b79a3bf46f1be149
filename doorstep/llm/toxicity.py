"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

Abuse often names its target, so a plain classifier learns to flag any mention of a group. To
counter this, the loss includes the squared change in a sentence's logit when its identity terms are
swapped (counterfactual logit pairing; Garg et al., 2019).

The model is a sparse logistic regression on words and their stems. Weights are non-negative, so
abuse cannot be hidden by surrounding it with harmless text.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, desc, sqrt, xxhash64

from doorstep.llm import arrays
from doorstep.llm.frames import Workspace, sample_labelled_docs, repartition_if_small
from doorstep.llm.identities import IDENTITY_TERMS, IdentityTermSwapper
from doorstep.llm.learning import Adam, prior_logit, sigmoid
from doorstep.llm.tokens import Tokens, iter_text_chunks

THRESHOLD = 0.3
# 0 means the whole word; the prefix stems let an insult match its inflected forms.
_STEM_LENGTHS = (0, 4, 6)
# Fallback logit for every text when the training data has no toxic examples.
_NON_TOXIC_LOGIT = -5.0
_VECTOR_SCHEMA = "doc_id long, label int, columns array<int>, values array<float>"


@dataclass(frozen=True)
class Training:
    """Training configuration for the classifier.

    Training uses at most ``max_rows`` labelled documents and at most as many counterfactual pairs.
    Executors reduce each to the ``max_features`` features most associated with toxicity.
    ``fairness`` weights the counterfactual penalty; ``l1`` and ``l2`` are in units of one
    document's loss.
    """

    max_rows: int = 20_000
    max_features: int = 1024
    fairness: float = 1.0
    identity_terms: Mapping[str, Sequence[str]] = field(
        default_factory=IDENTITY_TERMS.copy
    )
    l1: float = 0.3
    l2: float = 0.02
    steps: int = 400
    seed: int = 7


class _Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_table(cls, vectors: pa.Table) -> "_Sparse":
        columns, values = (
            vectors[name].combine_chunks() for name in ("columns", "values")
        )
        coo_arrays = columns.value_parent_indices(), columns.flatten(), values.flatten()
        return cls(len(vectors), *(array.to_numpy() for array in coo_arrays))

    def to_batch(
        self, doc_ids: Sequence[int], labels: Sequence[int | None]
    ) -> pa.RecordBatch:
        offsets = np.searchsorted(self.rows, np.arange(self.n_rows + 1)).astype(
            np.int32
        )
        return pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "label": pa.array(labels, pa.int32()),
                "columns": pa.ListArray.from_arrays(
                    offsets, self.columns.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    offsets, self.values.astype(np.float32)
                ),
            }
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def mean_gradient(self, errors: np.ndarray, n_columns: int) -> np.ndarray:
        sums = np.bincount(self.columns, self.values * errors[self.rows], n_columns)
        return sums / max(self.n_rows, 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the sorted hashes of the selected features, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, config: Training = Training()
    ) -> "ToxicityModel":
        """Train on the documents that have a ``label`` of 0 or 1 in ``labels``.

        Null labels and ids are skipped, and duplicate ids count once. If there are no toxic
        examples, the model predicts non-toxic for every text.
        """
        workspace = Workspace(docs.sparkSession, "toxicity")
        sample = workspace.store(
            sample_labelled_docs(docs, labels, config.max_rows, config.seed)
        )
        features = _select_features(repartition_if_small(sample), config.max_features)
        swapper = IdentityTermSwapper(config.identity_terms)
        vectors = workspace.store(
            repartition_if_small(sample).mapInArrow(
                lambda batches: _build_examples(batches, features, swapper),
                _VECTOR_SCHEMA,
            )
        )
        labelled = vectors.filter(col("label").isNotNull()).toArrow().sort_by("doc_id")
        counterfactuals = vectors.filter(col("label").isNull())
        sample_key = xxhash64("doc_id", "columns", "values")
        counterfactuals = (
            counterfactuals.orderBy(sample_key).limit(config.max_rows).toArrow()
        )
        workspace.release(sample, vectors)

        targets = labelled["label"].to_numpy()
        if not targets.any():
            return cls(features[:0], np.zeros(0), _NON_TOXIC_LOGIT)
        examples = _Sparse.from_table(labelled)
        deltas = _Sparse.from_table(counterfactuals)
        weights, bias = _fit_weights(examples, targets, deltas, len(features), config)
        return cls(features[weights > 0], weights[weights > 0], bias)

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts score lowest."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = [
                _vectorize(chunk, self.features).times(self.weights)
                for chunk in iter_text_chunks(texts)
            ]
            return pa.array(sigmoid(np.concatenate(logits) + self.bias))

        return toxicity(text)


def _hash_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every word and every stem."""
    tokens = Tokens([text.casefold() for text in texts])
    is_long_enough = np.concatenate(
        [tokens.sizes >= length for length in _STEM_LENGTHS]
    )
    hashes = np.concatenate([tokens.hashes(length) for length in _STEM_LENGTHS]).view(
        np.int64
    )
    return (
        np.tile(tokens.rows, len(_STEM_LENGTHS))[is_long_enough],
        hashes[is_long_enough],
    )


def _vectorize(texts: Sequence[str], features: np.ndarray) -> _Sparse:
    """Return a sparse matrix of log-scaled feature counts, with one row per text."""
    rows, hashes = _hash_features(texts)
    columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    in_vocab = columns >= 0
    coords, counts = np.unique(
        rows[in_vocab] << 32 | columns[in_vocab], return_counts=True
    )
    return _Sparse(len(texts), coords >> 32, coords & 0xFFFFFFFF, np.log2(1 + counts))


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the features whose presence most significantly raises the rate of toxic documents."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, 2 << 20):
            rows, hashes = _hash_features(batch["text"].to_pylist())
            features, feature_idx = np.unique(hashes, return_inverse=True)
            coords = np.sort(feature_idx << 32 | rows)
            coords = coords[arrays.find_runs(coords)[0]]
            is_toxic = batch["label"].to_numpy()[coords & 0xFFFFFFFF] > 0
            counts = [
                np.bincount(c >> 32, minlength=len(features))
                for c in (coords, coords[is_toxic])
            ]
            yield pa.record_batch(
                [features, *counts], names=["feature", "n_docs", "n_toxic"]
            )

    base_rate = sample.agg(avg("label")).first()[0] or 0.0
    excess = (F.sum("n_toxic") - base_rate * F.sum("n_docs")) / sqrt(F.sum("n_docs"))
    top_features = (
        sample.mapInArrow(
            count_doc_frequencies, "feature long, n_docs long, n_toxic long"
        )
        .groupBy("feature")
        .agg(excess.alias("excess"), F.sum("n_toxic").alias("n_toxic"))
        .filter(
            (col("n_toxic") > 1)
            & (col("excess") > 3 * (base_rate * (1 - base_rate)) ** 0.5)
        )
        .orderBy(desc("excess"), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _build_examples(
    batches: Iterable[pa.RecordBatch],
    features: np.ndarray,
    swapper: IdentityTermSwapper,
) -> Iterator[pa.RecordBatch]:
    """Yield a labelled vector per document and an unlabelled delta per counterfactual pair."""
    for batch in arrays.split_batches(batches, 256 << 10):
        doc_ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
        yield _vectorize(texts, features).to_batch(doc_ids, batch["label"].to_pylist())
        pairs = [
            (doc_id, pair)
            for doc_id, text in zip(doc_ids, texts, strict=True)
            for pair in swapper.pairs(text)
        ]
        if pairs:
            vectors = _vectorize(
                [sentence for _, pair in pairs for sentence in pair], features
            )
            coords, coord_idx = np.unique(
                vectors.rows // 2 << 32 | vectors.columns, return_inverse=True
            )
            diff = np.bincount(
                coord_idx, np.where(vectors.rows % 2, -vectors.values, vectors.values)
            )
            coords, diff = coords[diff != 0], diff[diff != 0]
            deltas = _Sparse(len(pairs), coords >> 32, coords & 0xFFFFFFFF, diff)
            yield deltas.to_batch([doc_id for doc_id, _ in pairs], [None] * len(pairs))


def _fit_weights(
    examples: _Sparse,
    targets: np.ndarray,
    deltas: _Sparse,
    n_features: int,
    config: Training,
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the counterfactual penalty, keeping the weights non-negative."""
    weights = np.zeros(n_features)
    bias = np.array([prior_logit(targets)])
    optimiser = Adam([weights, bias], rate=0.2, steps=config.steps)
    for _ in range(config.steps):
        errors = sigmoid(examples.times(weights) + bias) - targets
        gradient = (
            examples.mean_gradient(errors, n_features)
            + 2
            * config.fairness
            * deltas.mean_gradient(deltas.times(weights), n_features)
            + (config.l1 + 2 * config.l2 * weights) / len(targets)
        )
        optimiser.step([gradient, errors.mean(keepdims=True)])
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
