"""Language identification using per-byte GRU predictions, mean-pooled over each document."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from doorstep.llm import arrays
from doorstep.llm.gru import PAD, ByteLabeller
from doorstep.llm.learning import Adam
from doorstep.operators.lookup import lookup_join

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
# Texts are split into consecutive windows and batched, so a long text does not reduce throughput.
_WINDOW_BYTES = 128
_WINDOW_BATCH_SIZE = 1024
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training the network.

    Training uses one excerpt of ``excerpt_chars`` characters from each of about
    ``rows_per_language`` documents per language, up to ``max_rows`` in total. Each of the ``steps``
    samples ``batch`` sequences of ``span`` bytes, uniformly across languages. More languages need
    more ``hidden`` units.
    """

    rows_per_language: int = 1000
    max_rows: int = 50_000
    excerpt_chars: int = 1000
    hidden: int = 8
    steps: int = 300
    batch: int = 64
    span: int = 48
    seed: int = 6


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier, holding the sorted language labels and the trained network."""

    languages: tuple[str, ...]
    network: ByteLabeller

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on rows with a non-null ``lang`` and a ``text`` containing at least one letter."""
        sample = _sample_excerpts(docs, config).toArrow()
        sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
        encoded_langs = sample["lang"].combine_chunks().dictionary_encode()
        languages = tuple(encoded_langs.dictionary.to_pylist())
        rng = np.random.default_rng(config.seed)
        network = ByteLabeller.initial(config.hidden, max(len(languages), 1), rng)
        if len(languages) > 1:
            _train(
                network,
                sample["text"].combine_chunks(),
                encoded_langs.indices.to_numpy(),
                config,
                rng,
            )
        return cls(languages, network)

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely ``lang`` and ``score``, its mean per-byte probability.

        Ties resolve to the first language. Text that is null or has no letters gets ``und`` with
        score 0, as does every text if the model had no training data.
        """

        @arrow_udf("lang string, score double")
        def language(texts: pa.Array) -> pa.Array:
            chunks = arrays.slices_by_bytes(texts, _CHUNK_BYTES)
            doc_probs = np.concatenate([self._pooled(texts[chunk]) for chunk in chunks])
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(
                False
            )
            is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(
                self.languages
            )
            lang_codes = pa.array([UNDETERMINED, *self.languages])
            best_idx = (doc_probs.argmax(axis=1) + 1) * is_classifiable
            score = doc_probs.max(axis=1).clip(0, 1) * is_classifiable
            return pa.StructArray.from_arrays(
                [lang_codes.take(best_idx), pa.array(score)], ["lang", "score"]
            )

        return language(text)

    def byte_labels(self, text: Column) -> Column:
        """Return each byte's predicted index into ``languages``, to locate language switches."""

        @arrow_udf("array<smallint>")
        def labels(texts: pa.Array) -> pa.Array:
            batch_labels = [
                probs.argmax(axis=0).T[mask.T].astype(np.int16)
                for _, mask, probs in self._read(texts)
            ]
            offsets = arrays.flatten_bytes(texts)[1].astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, np.concatenate([np.zeros(0, np.int16), *batch_labels])
            )

        return labels(text)

    def _read(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text indices, non-padding mask and probabilities for each batch of windows."""
        data, offsets = arrays.flatten_bytes(texts)
        rows, window_idx = arrays.expand_sizes(-(-np.diff(offsets) // _WINDOW_BYTES))
        starts = offsets[rows] + window_idx * _WINDOW_BYTES
        stops = offsets[rows + 1]
        for batch_start in range(0, len(rows), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            tokens = _build_window_matrix(
                data, starts[batch], stops[batch], _WINDOW_BYTES
            )
            yield rows[batch], tokens != PAD, self.network.probabilities(tokens)

    def _pooled(self, texts: pa.Array) -> np.ndarray:
        sums = np.zeros((len(texts), len(self.network.bias)))
        for rows, mask, probabilities in self._read(texts):
            np.add.at(sums, rows, (probabilities * mask).sum(axis=1).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def _sample_excerpts(docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return a bounded sample of training excerpts, stratified by language.

    Per-language counts are computed first so that each row can be sampled independently. This
    avoids the skew of shuffling a dominant language into a single task.
    """
    labelled_docs = docs.filter(col("lang").isNotNull()).select("lang", "text")
    # Estimate each row's rank within its language from its uniformly distributed hash.
    estimated_rank = col("count") * (col("draw") / 2.0**64 + 0.5)
    n_start_positions = greatest(length("text") - config.excerpt_chars + 1, lit(1))
    start = pmod(col("draw"), n_start_positions).cast("int") + 1
    return (
        lookup_join(
            labelled_docs, labelled_docs.groupBy("lang").count(), ["lang"], "inner"
        )
        .withColumn("draw", xxhash64("text", lit(config.seed)))
        .filter(
            (estimated_rank <= config.rows_per_language)
            & col("text").rlike(_LETTER_PATTERN)
        )
        .withColumn("text", substring("text", start, config.excerpt_chars))
        .distinct()
        .orderBy(estimated_rank, "lang")
        .limit(config.max_rows)
    )


def _build_window_matrix(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, window_size: int
) -> np.ndarray:
    """Build one column of ``window_size`` bytes per start offset, padded from its stop offset on."""
    positions = starts + np.arange(window_size)[:, None]
    return np.where(positions < stops, data.take(positions, mode="clip"), np.int16(PAD))


def _train(
    network: ByteLabeller,
    texts: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    data, offsets = arrays.flatten_bytes(texts)
    label_starts, label_counts = arrays.find_runs(labels)
    optimiser = Adam(network.parameters, rate=0.08, steps=config.steps)
    for _ in range(config.steps):
        batch_labels = rng.integers(len(label_counts), size=config.batch)
        rows = label_starts[batch_labels] + rng.integers(label_counts[batch_labels])
        max_start = np.maximum(offsets[rows + 1] - offsets[rows] - config.span, 0)
        tokens = _build_window_matrix(
            data,
            offsets[rows] + rng.integers(max_start + 1),
            offsets[rows + 1],
            config.span,
        )
        gradients = network.gradients(tokens, batch_labels)
        grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        optimiser.step([gradient / max(grad_norm, 1) for gradient in gradients])
