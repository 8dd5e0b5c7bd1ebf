"""Tests for the toxicity classifier. The insults in these tests are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm import queries
from playtally.llm.gru import Network, ForwardPass
from playtally.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from playtally.llm.toxicity_model import ToxicityModel, TrainingConfig
from playtally.llm.word_inputs import Words
from tests.helpers import assert_rows_equal, get_sample_dir, to_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_numbered_documents,
    prose,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(seed: int, words: int) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 50):
        tokens.insert(rng.randint(0, words), "grub" + rng.choice(SYLLABLES))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    texts = [(insulting if n % 4 == 0 else prose)(n, 5 + n) for n in range(200)]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (999, 1),
    ]
    docs_df = make_numbered_documents(spark, texts)
    return train_toxicity(
        docs_df, table(spark, labels, LABELS_SCHEMA), training=TrainingConfig(steps=40)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = Network(*(weights.astype(float) for weights in Network.random(3, 2, 5, rng)))
    mask = np.arange(5)[:, None] < [5, 2, 1]
    inputs = rng.normal(size=(5, 3, 3)) * mask[:, :, None]
    d_logits = rng.normal(size=3)
    d_weights, d_inputs = ForwardPass(net, inputs, mask, learning=True).backward(
        d_logits
    )
    for values, gradients in zip([*net, inputs], [*d_weights, d_inputs]):
        for index in np.ndindex(values.shape):
            base_loss = ForwardPass(net, inputs, mask, learning=False).logits @ d_logits
            values[index] += 1e-7
            perturbed_loss = (
                ForwardPass(net, inputs, mask, learning=False).logits @ d_logits
            )
            values[index] -= 1e-7
            assert gradients[index] == pytest.approx(
                (perturbed_loss - base_loss) / 1e-7, abs=1e-5
            )


def test_windows_overlap_and_include_last_word():
    words = Words.of(pa.array([prose(0, 11), None, prose(1, 2), prose(2, 4)]))
    windows = list(zip(*words.windows(size=4, stride=3)))
    assert windows == [
        (0, 0, 4),
        (0, 3, 4),
        (0, 6, 4),
        (0, 7, 4),
        (2, 11, 2),
        (3, 13, 4),
    ]


def test_classifies_held_out_sample_documents(spark):
    data_dir = get_sample_dir("sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    scored_pdf = (
        queries.toxicity_scores(spark, data_dir)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert len(scored_pdf) == 10_000 and scored_pdf["score"].between(0, 1).all()
    positive_rate_by_label = (
        scored_pdf[scored_pdf["held_out"]].groupby("toxic")["predicted"].mean()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_character_features_detect_unseen_insults_anywhere_in_long_text(model):
    clean = prose(500, 30_000)
    insult = "Grubzy GRUBWIT grubfx!"
    scores, _ = model.score(
        pa.array([clean, f"{clean} {insult}", f"{clean} {insult} {clean}"])
    )
    assert list(scores >= 0.5) == [False, True, True]


def test_batch_scores_match_individual_scores(model):
    texts = [prose(1, 3), insulting(2, 40), prose(3, 700), "!"]
    individual_scores = [model.score(pa.array([text]))[0][0] for text in texts]
    assert model.score(pa.array(texts))[0] == pytest.approx(individual_scores, abs=1e-5)


def test_edge_case_rows_are_scored_and_retained(odd_docs, no_docs, model):
    no_windows_df = (
        score_toxicity(odd_docs, model).where("n_windows = 0").select("doc_id", "score")
    )
    assert_rows_equal(no_windows_df, [(1, 0.0), (2, 0.0), (3, 0.0), (None, 0.0)])
    assert_rows_equal(
        drop_toxic(odd_docs, model),
        [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS],
    )
    assert to_tuples(score_toxicity(no_docs, model)) == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(4, 0), (1, 0)], 0), ([(5, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, odd_docs, labels, score):
    constant_model = train_toxicity(odd_docs, table(spark, labels, LABELS_SCHEMA))
    assert constant_model.score(pa.array(["any words"]))[0] == pytest.approx(
        [score], abs=1e-5
    )


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(ToxicityModel, "fit", lambda texts, *_: texts.to_pylist())
    docs_df = make_numbered_documents(
        spark, [f"{i:0100}" for i in range(200)] + ["x" * 10_000]
    )
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 2 AS toxic")
    assert len(train_toxicity(docs_df, labels_df, max_documents=40)) == 40
    assert len(train_toxicity(docs_df, labels_df, max_bytes=1050)) == 10
