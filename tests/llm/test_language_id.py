import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import collect_by_id, documents, sample_rows, random_sentence
from tests.support import assert_tables_equal
from wattline.llm import gru, queries
from wattline.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)

ALPHABETS = {"aa": "abcdef", "el": "αβγδεζ", "zz": "uvwxyz"}
FAST_TRAINING_CONFIG = TrainingConfig(sample_texts=60, steps=40)


def make_labelled_docs(spark):
    """Create labelled documents in three synthetic languages with a 30:1:1 class imbalance."""
    languages = ["aa"] * 600 + ["el", "zz"] * 20
    return documents(
        spark,
        [
            (i, random_sentence(i, 20, ALPHABETS[lang]), lang)
            for i, lang in enumerate(languages)
        ],
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_labelled_docs(spark), FAST_TRAINING_CONFIG)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(5)
    network = gru.GRUNetwork(
        *(weights.astype(float) for weights in gru.init_network(3, 4, rng))
    )
    symbols = rng.integers(0, 5, (7, 6))
    labels = rng.integers(0, 3, 6)
    symbols[4:, :2] = gru.PAD
    _, gradients = gru.loss_and_gradient(network, symbols, labels)
    for name, weights, gradient in zip(network._fields, network, gradients):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        perturbed_networks = (
            network._replace(**{name: weights + delta})
            for delta in (perturbation, -perturbation)
        )
        loss_plus, loss_minus = (
            gru.loss_and_gradient(net, symbols, labels)[0] for net in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        ), name


def test_prediction_uses_bidirectional_context_and_ignores_padding():
    network = gru.init_network(3, 4, np.random.default_rng(6))

    def predict_middle(*symbols: int) -> np.ndarray:
        return gru.predict_probabilities(network, np.array(symbols)[:, None])[:, 1, 0]

    assert predict_middle(1, 2, 3, gru.PAD, gru.PAD) == pytest.approx(
        predict_middle(1, 2, 3)
    )
    assert (
        predict_middle(9, 2, 3)
        != pytest.approx(predict_middle(1, 2, 3))
        != predict_middle(1, 2, 9)
    )


def test_probabilities_are_pooled_over_entire_text(model):
    text = f"{random_sentence(1, 10_000, ALPHABETS['aa'])} {random_sentence(2, 30_000, ALPHABETS['zz'])}"
    assert model.probabilities(pa.array([text]))[0] == pytest.approx(
        [0.25, 0, 0.75], abs=0.03
    )


def test_training_is_invariant_to_duplicates_and_partitioning(spark, model):
    retrained = fit_language_model(
        make_labelled_docs(spark).union(make_labelled_docs(spark)).repartition(5),
        FAST_TRAINING_CONFIG,
    )
    assert retrained.languages == model.languages == tuple(ALPHABETS)
    assert all(map(np.array_equal, retrained.network, model.network))


def test_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … €"),
        (None, "γαβ δε", "aa"),
        (5, "FACE"),
        (5, "FACE"),
        (6, "zyx wuv"),
    ]
    docs = documents(spark, rows)
    predictions = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + [
        "el",
        "aa",
        "aa",
        "zz",
    ]
    assert [row.score for row in predictions[:3]] == [0] * 3
    assert_tables_equal(
        filter_by_language_score(docs, model), documents(spark, rows[3:])
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_single_language_and_empty_training_sets(spark):
    docs = documents(
        spark, [(1, "some words", "aa"), (2, "other words", None), (3, None, "zz")]
    )
    assert collect_by_id(
        identify_languages(docs, fit_language_model(docs)), "lang_pred"
    ) == {1: "aa", 2: "aa", 3: "und"}
    assert set(
        collect_by_id(
            identify_languages(docs, fit_language_model(docs.limit(0))), "lang_pred"
        ).values()
    ) == {"und"}


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions = collect_by_id(queries.document_languages(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 4 == 2) and 0 <= row.score <= 1
        for i, row in predictions.items()
    )
    held_out = [
        doc
        for doc in sample_rows(sample_dir, "documents")
        if predictions[doc["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.98
    )
