"""Text quality classifier: pooled word vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from doorstep.llm import arrays
from doorstep.llm.frames import sample_labelled_docs
from doorstep.llm.learning import Adam, prior_logit, sigmoid
from doorstep.llm.word_vectors import RandomIndexing, WordVectors

_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Training:
    """Training configuration for the classifier.

    Word vectors are fitted on all documents. The network uses at most ``max_rows`` labelled
    documents, with a ``calibration`` fraction of each class held out to tune the temperature.
    """

    indexing: RandomIndexing = RandomIndexing()
    max_rows: int = 30_000
    calibration: float = 0.2
    hidden: int = 32
    decay: float = 3e-3
    steps: int = 1500
    batch: int = 256
    seed: int = 1


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a logit output."""

    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray, config: Training) -> "Network":
        """Train, then calibrate on a holdout set. Single-class labels give a constant model."""
        rng = np.random.default_rng(config.seed)
        holdout = np.zeros(len(labels), bool)
        for label in (0, 1):
            indices = rng.permutation(np.flatnonzero(labels == label))
            holdout[indices[: int(len(indices) * config.calibration)]] = True
        has_both_classes = 0 < labels.sum() < len(labels)
        n_features = inputs.shape[1]
        network = cls(
            centre=(
                inputs[~holdout].mean(axis=0)
                if has_both_classes
                else np.zeros(n_features)
            ),
            scale=(
                inputs[~holdout].std(axis=0) + 1e-3
                if has_both_classes
                else np.ones(n_features)
            ),
            inner=rng.normal(0, n_features**-0.5, (n_features, config.hidden)),
            inner_bias=np.zeros(config.hidden),
            outer=np.zeros(config.hidden),
            outer_bias=np.array([prior_logit(labels)]),
        )
        if not has_both_classes:
            return network
        network._train(inputs[~holdout], labels[~holdout], config, rng)
        return (
            network.calibrated(inputs[holdout], labels[holdout])
            if holdout.any()
            else network
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self._forward(inputs)[-1] / self.temperature)

    def calibrated(self, inputs: np.ndarray, labels: np.ndarray) -> "Network":
        """Return a copy whose temperature minimises log loss on these rows (Guo et al., 2017).

        Targets are smoothed as in Platt scaling to avoid overconfidence on perfectly separable data.
        """
        logits = self._forward(inputs)[-1]
        n_pos = labels.sum()
        targets = np.where(
            labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
        )
        losses = [
            np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
            for t in _TEMPERATURES
        ]
        return replace(self, temperature=float(_TEMPERATURES[np.argmin(losses)]))

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        standardised = (inputs - self.centre) / self.scale
        hidden = np.maximum(standardised @ self.inner + self.inner_bias, 0)
        return standardised, hidden, hidden @ self.outer + self.outer_bias

    def _train(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        config: Training,
        rng: np.random.Generator,
    ) -> None:
        parameters = [self.inner, self.inner_bias, self.outer, self.outer_bias]
        optimiser = Adam(parameters, rate=0.01, steps=config.steps)
        for _ in range(config.steps):
            batch_indices = rng.integers(len(labels), size=config.batch)
            standardised, hidden, logits = self._forward(inputs[batch_indices])
            logit_grads = (sigmoid(logits) - labels[batch_indices]) / config.batch
            hidden_grads = np.outer(logit_grads, self.outer) * (hidden > 0)
            optimiser.step(
                [
                    standardised.T @ hidden_grads + config.decay * self.inner,
                    hidden_grads.sum(axis=0),
                    hidden.T @ logit_grads + config.decay * self.outer,
                    logit_grads.sum(keepdims=True),
                ]
            )


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network that scores their pooled features."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, config: Training = Training()
    ) -> "QualityModel":
        """Train on the documents that have a ``label`` of 0 or 1 in ``labels``.

        Null labels and ids are ignored, and duplicate ids count once. Unless both classes are
        present, every text scores the smoothed prior of label 1, which is 0.5 with no labels.
        """
        vectors = config.indexing.fit(docs)

        @arrow_udf("binary")
        def pool_vectors(texts: pa.Array) -> pa.Array:
            return arrays.matrix_to_binary(vectors.pool(texts))

        sample = sample_labelled_docs(docs, labels, config.max_rows, config.seed)
        rows = sample.select(
            "doc_id", "label", pool_vectors("text").alias("pooled")
        ).toArrow()
        rows = rows.sort_by("doc_id")
        values = np.frombuffer(b"".join(rows["pooled"].to_pylist()), np.float32)
        inputs = values.reshape(-1, vectors.pooled_width)
        return cls(vectors, Network.fit(inputs, rows["label"].to_numpy(), config))

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality.

        Null and blank texts are scored as zero vectors.
        """

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.network.probabilities(self.vectors.pool(texts)))

        return quality(text)
