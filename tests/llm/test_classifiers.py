"""Tests for the quality, toxicity and language classifiers: accuracy, components and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from doorstep.llm import language, quality, queries, toxicity
from doorstep.llm.gru import PAD, ByteLabeller
from doorstep.llm.identities import IdentityTermSwapper
from doorstep.llm.learning import sigmoid
from doorstep.llm.word_vectors import RandomIndexing
from tests.llm.corpus import make_documents_df, random_text, read_stored_rows

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n"),
    (None, "ba ke"),
    (903, "li mo"),
    (903, "li mo"),
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def values(spark, texts, column_fn):
    scored_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", column_fn(col("text"))
    )
    return [value for _, value in sorted(scored_df.collect())]


def get_held_out_pairs(predictions_df, true_labels, column, n_folds, held_out_fold):
    rows = predictions_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % n_folds == held_out_fold)
        for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    return [
        (true_labels[row.doc_id], row[column])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]


def recall_by_label(pairs):
    return {
        label: np.mean(
            [predicted == label for actual, predicted in pairs if actual == label]
        )
        for label, _ in pairs
    }


def test_quality_recall_on_held_out_documents(spark, medium_dir):
    true_labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "quality"))
    recall = recall_by_label(
        get_held_out_pairs(
            queries.quality_scores(spark, medium_dir), true_labels, "predicted", 3, 1
        )
    )
    assert recall[0] >= 0.9 and recall[1] >= 0.97


def test_toxicity_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    # Exclude junk documents labelled toxic: they can keep the label with no abusive text left.
    labels = read_stored_rows(data_dir, "labels", "doc_id", "toxic", "quality")
    true_labels = {
        doc_id: toxic for doc_id, toxic, is_prose in labels if is_prose or not toxic
    }
    recall = recall_by_label(
        get_held_out_pairs(
            queries.toxicity_scores(spark, data_dir), true_labels, "predicted", 4, 2
        )
    )
    assert recall[0] >= 0.99 and recall[1] >= 0.98


def test_language_recall_on_held_out_documents(spark, medium_dir):
    true_labels = dict(read_stored_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions_df = queries.language_predictions(spark, medium_dir)
    assert (
        min(
            recall_by_label(
                get_held_out_pairs(predictions_df, true_labels, "lang_pred", 4, 2)
            ).values()
        )
        >= 0.93
    )


def test_words_in_same_context_get_same_vector(spark):
    texts = [
        "we feed the cat at noon",
        "we feed the dog at noon",
        "prices rose by nine per cent",
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    indexing = RandomIndexing(min_count=0)
    vectors = indexing.fit(docs_df)
    cat, dog, nine = vectors.pool(pa.array(["cat", "dog", "nine"]))[
        :, : indexing.dimensions
    ]
    assert cat @ dog == pytest.approx(1) and cat @ nine < 0.7
    assert (indexing.fit(docs_df.coalesce(1)).table == vectors.table).all()


def test_temperature_scaling_calibrates_overconfident_network():
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(3000, 20))
    true_probs = sigmoid(inputs[:, 0])
    labels = (rng.random(3000) < true_probs).astype(int)
    network = quality.Network.fit(inputs[:2000], labels[:2000], quality.Training())
    assert network.temperature > 1.5
    assert (
        np.abs(network.probabilities(inputs[2000:]) - true_probs[2000:]).mean() < 0.13
    )


def test_quality_model_handles_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, 60).replace(" ", " " if n % 2 else " $$ "))
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (0, 0),
        (900, None),
        (901, 0),
        (None, 1),
        (5000, 1),
    ]
    model = quality.QualityModel.fit(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), make_labels_df(spark, labels)
    )
    prose = random_text(rng, 60)
    junk = random_text(rng, 50_000).replace(" ", " $$ ")
    null_score, empty_score, prose_score, junk_score = values(
        spark, [None, "", prose, f"{prose} {junk}"], model.score
    )
    assert null_score == empty_score and prose_score > 0.5 > junk_score


def test_pooling_distinguishes_consecutive_repeats_from_interleaved_words(spark):
    texts = [
        "one two three four " * 9,
        "".join(f"{w} " * 9 for w in ("one", "two", "three", "four")),
    ]
    vectors = RandomIndexing().fit(make_documents_df(spark, list(enumerate(texts))))
    interleaved, consecutive = vectors.pool(pa.array(texts)).reshape(2, 4, -1)
    assert np.allclose(interleaved[:3], consecutive[:3])
    assert consecutive[3].sum() > interleaved[3].sum() == 0


def test_identity_term_alone_is_not_toxic(spark):
    # Synthetic, biased training data: the identity term only appears alongside an insult.
    rng = random.Random(2)
    toxic_texts = [
        f"{random_text(rng, 8)}. The deaf neighbour is a {word}."
        for word in ("dolt", "twit") * 20
    ]
    benign_texts = [
        f"{random_text(rng, 8)}. The neighbour is a {word}."
        for word in ("baker", "nurse") * 40
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(toxic_texts + benign_texts), *EDGE_CASE_ROWS]
    )
    labels_df = make_labels_df(
        spark, [(n, int(n < 40)) for n in range(120)] + [(900, 0), (901, None)]
    )
    eval_texts = [
        "Deaf pupils met a deaf baker.",
        "What a twit.",
        f"{random_text(rng, 50_000)} dolt",
        None,
        "",
    ]

    def predict_toxic(fairness):
        model = toxicity.ToxicityModel.fit(
            docs_df, labels_df, toxicity.Training(fairness=fairness)
        )
        return [
            score >= toxicity.THRESHOLD
            for score in values(spark, eval_texts, model.score)
        ]

    assert predict_toxic(fairness=0)[0]
    assert predict_toxic(fairness=1) == [False, True, True, False, False]


def test_swaps_change_only_whole_identity_terms():
    swapper = IdentityTermSwapper({"people": ("men", "women")})
    assert list(swapper.pairs("Amen. Two Men sang")) == [
        (" two men sang", " two women sang"),
        (" two men sang", " two people sang"),
    ]


def test_backprop_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteLabeller.initial(hidden=4, n_labels=3, rng=rng, dtype=np.float64)
    symbols = rng.integers(5, size=(7, 3))
    labels = np.array([0, 2, 1])
    symbols[4:, 1] = PAD

    def compute_loss():
        label_probs = network.probabilities(symbols)[labels, :, np.arange(3)].T
        return -np.log(label_probs[symbols != PAD]).mean()

    for weights, gradient in zip(
        network.parameters, network.gradients(symbols, labels), strict=True
    ):
        perturbation = rng.normal(size=weights.shape) * 1e-7
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation
    assert np.allclose(
        network.probabilities(symbols)[:, :4, 1],
        network.probabilities(symbols[:4])[..., 1],
    )


def test_language_model_handles_edge_case_rows(spark):
    rng = random.Random(3)
    north_syllables = ["sk", "ør", "tt", "hv"]
    south_syllables = ["la", "mi", "ño", "pa"]
    rows = [
        (n, random_text(rng, 30, south_syllables if n % 2 else north_syllables))
        for n in range(40)
    ]
    lang_col = when(
        col("doc_id") < 902, lit(["no", "so"])[(col("doc_id") % 2).cast("int")]
    )
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS).withColumn(
        "lang", lang_col
    )
    model = language.LanguageModel.fit(docs_df, language.TrainingConfig(steps=60))
    mixed_text = f"{random_text(rng, 3000, north_syllables)} {random_text(rng, 27_000, south_syllables)}"
    predictions = values(spark, [None, "", "12 ?!", "skør", mixed_text], model.predict)
    assert [row.lang for row in predictions] == ["und", "und", "und", "no", "so"]
    assert predictions[0].score == 0 and predictions[-1].score == pytest.approx(
        0.9, abs=0.02
    )
    null_labels, mixed_labels = values(spark, [None, mixed_text], model.byte_labels)
    assert null_labels == [] and len(mixed_labels) == len(mixed_text.encode())
    assert (
        np.mean(mixed_labels[:15_000]) < 0.01 and np.mean(mixed_labels[25_000:]) > 0.99
    )


def test_models_handle_empty_training_data(spark):
    docs_df = make_documents_df(spark, [])
    labels_df = make_labels_df(spark, [])
    assert values(
        spark, ["text"], quality.QualityModel.fit(docs_df, labels_df).score
    ) == [0.5]
    assert (
        values(spark, ["text"], toxicity.ToxicityModel.fit(docs_df, labels_df).score)[0]
        < 0.01
    )
    model = language.LanguageModel.fit(docs_df.withColumn("lang", lit("en")))
    assert values(spark, ["text"], model.predict) == [("und", 0)]
    assert values(spark, [], model.predict) == []
