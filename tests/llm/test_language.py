"""Tests for language identification, including RNN gradient checks and held-out accuracy."""

import zlib

import numpy as np
import pytest

from coverline.llm import jobs
from coverline.llm.language import LanguageModel, TrainingConfig, fit_language_model
from coverline.llm.recurrent import PADDING, RecurrentNetwork
from coverline.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_docs_with_ids,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support.tables import read_rows, collect_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
FAST_TRAINING_CONFIG = TrainingConfig(docs_per_language=20, steps=60, batch_windows=16)


def greek(seed, length):
    return prose(seed, length).translate(str.maketrans("waeioubdklm", "ωαειουβδκλμ"))


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (i, generate_text(i, 150), lang)
        for i in range(30)
        for generate_text, lang in ((prose, "latin"), (greek, "greek"))
    ]
    return create_small_table(
        spark,
        [*rows, (None, None, "blank"), (1, "123", "digits"), (2, "no label", None)],
        DOCS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, FAST_TRAINING_CONFIG)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = RecurrentNetwork(
        *(param.astype(float) for param in RecurrentNetwork.random(3, 3, rng))
    )
    windows = rng.integers(4, size=(6, 5))
    labels = rng.integers(3, size=5)
    windows[3:, 0] = PADDING

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[:, labels, np.arange(5)][windows != PADDING]
        ).mean()

    for weights, gradients in zip(network, network.gradient(windows, labels)):
        for index in np.ndindex(weights.shape):
            if weights is not network.inputs or index[1] % 257 in (
                0,
                1,
                2,
                3,
                4,
                PADDING,
            ):
                base_loss = compute_loss()
                weights[index] += 1e-7
                assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                    gradients[index], abs=1e-5
                )


def test_network_is_bidirectional_and_ignores_padding():
    network = RecurrentNetwork.random(4, 2, np.random.default_rng(0))
    baseline, changed_start, changed_end = network.probabilities(
        np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    ).T[:, :, 1]
    assert not np.allclose(baseline, changed_start) and not np.allclose(
        baseline, changed_end
    )
    assert network.probabilities(np.array([[1, 2, 3, PADDING, PADDING]]).T)[
        1, :, 0
    ] == pytest.approx(baseline)


def predict_bytewise(network, text_bytes):
    def iter_hidden_states(direction, symbols):
        state = np.zeros(network.inputs.shape[-1])
        for symbol in symbols:
            input_proj = network.inputs[:, 257 * direction + symbol]
            hidden_proj = state @ network.recurrent[:, direction]
            update_gate, reset_gate = 1 / (
                1 + np.exp(-input_proj[:2] - hidden_proj[:2])
            )
            state = update_gate * state + (1 - update_gate) * np.tanh(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            yield state

    state_pairs = zip(
        iter_hidden_states(0, text_bytes),
        list(iter_hidden_states(1, text_bytes[::-1]))[::-1],
    )
    exp_logits = np.exp(
        [
            network.output[0] @ forward
            + network.output[1] @ backward
            + network.bias[:, 0]
            for forward, backward in state_pairs
        ]
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@pytest.mark.parametrize("window_bytes", [1, 7, 64])
def test_windowed_inference_matches_bytewise_reference(spark, window_bytes):
    network = RecurrentNetwork.random(5, 3, np.random.default_rng(0))
    network.inputs[0] += 2
    model = LanguageModel(("a", "b", "c"), network, window_bytes)
    texts = ["x", greek(1, 3), prose(2, 40), greek(3, 30)]
    actual = collect_by_doc_id(
        model.label_bytes(
            model.identify(create_docs_with_ids(spark, [*texts, ""]).coalesce(1))
        )
    )
    for doc_id, text in enumerate(texts):
        expected = predict_bytewise(network, text.encode())
        assert [score for _, score in actual[doc_id]["lang_scores"]] == pytest.approx(
            expected.mean(axis=0), abs=2e-6
        )
        assert actual[doc_id]["byte_langs"] == expected.argmax(axis=1).tolist()


def test_ties_resolve_to_first_language(spark):
    network = RecurrentNetwork.random(2, 2, np.random.default_rng(0))
    network.output[:] = 0
    actual = (
        LanguageModel(("first", "second"), network, 8)
        .identify(create_docs_with_ids(spark, ["text"]))
        .first()
    )
    assert (actual.lang_pred, actual.score) == ("first", 0.5)


def test_training_includes_rows_with_null_id(spark, tmp_path):
    create_small_table(spark, [(None, "text", "en")], DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert jobs.document_languages(spark, str(tmp_path)).collect() == [
        (None, False, "en", 1.0)
    ]


def test_identify_handles_edge_cases_and_scores_full_text(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS[:3], "12 + 34 😀"]),
        (None, greek(1, 9)),
        *[(4, prose(1, 9))] * 2,
    ]
    rows.append((5, f"{prose(0, 10_000)} {greek(0, 30_000)}"))
    actual = collect_rows(
        model.identify(
            add_conflicting_columns(table(spark, rows)).selectExpr(
                "*", "'old' AS score"
            )
        )
    )
    expected = {
        0: "und",
        1: "und",
        2: "und",
        3: "und",
        None: "greek",
        4: "latin",
        5: "greek",
    }
    assert (
        len(actual) == len(rows)
        and {row["doc_id"]: row["lang_pred"] for row in actual} == expected
    )
    assert all(
        row["score"] == 0 if row["lang_pred"] == "und" else 0.5 < row["score"] <= 1
        for row in actual
    )


def test_labels_bytes_in_mixed_language_text(spark, model):
    latin_text = prose(1, 40)
    greek_text = greek(2, 40)
    actual = collect_by_doc_id(
        model.label_bytes(create_docs_with_ids(spark, [latin_text + greek_text, None]))
    )
    expected = ["latin"] * len(latin_text) + ["greek"] * len(greek_text.encode())
    is_correct = [
        model.languages[label] == lang
        for label, lang in zip(actual[0]["byte_langs"], expected, strict=True)
    ]
    assert np.mean(is_correct) > 0.95 and actual[1]["byte_langs"] == []


def test_training_is_independent_of_partitioning(examples, model):
    retrained = fit_language_model(examples.repartition(5), FAST_TRAINING_CONFIG)
    assert model.languages == retrained.languages == ("greek", "latin")
    assert all(
        np.array_equal(*weight_pair)
        for weight_pair in zip(model.network, retrained.network)
    )


@pytest.mark.parametrize(
    "condition, lang", [("lang = 'latin'", "latin"), ("false", "und")]
)
def test_fewer_than_two_languages(spark, examples, condition, lang):
    fitted = fit_language_model(examples.filter(condition), FAST_TRAINING_CONFIG)
    assert (
        fitted.identify(create_docs_with_ids(spark, [greek(0, 5)])).first().lang_pred
        == lang
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    actual = collect_by_doc_id(jobs.document_languages(spark, sample_dir))
    docs = read_rows(sample_dir, "documents")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in actual.items()
    )
    is_correct = [
        actual[doc["doc_id"]]["lang_pred"] == doc["lang"]
        for doc in docs
        if actual[doc["doc_id"]]["held_out"]
    ]
    assert len(actual) == len(docs) and np.mean(is_correct) > 0.97
