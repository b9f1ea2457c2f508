import random
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    get_executed_plan,
    generate_prose,
    add_conflicting_columns,
    generate_words,
)
from tests.support import create_df, rows
from tillhouse.llm.crf import LinearChainCRF
from tillhouse.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    score_lines,
    score_quality,
)


def labels(spark, data):
    return create_df(spark, "doc_id long, quality int", data)


def generate_garbled_text(rng, num_words):
    """Generate synthetic, deliberately garbled text."""
    return rng.choice([" | ", "### ", "!! "]).join(generate_words(rng, num_words))


def generate_labelled_texts():
    rng = random.Random(2)
    generators = {
        1: lambda: generate_prose(rng, rng.randint(1, 8)),
        0: lambda: generate_garbled_text(rng, rng.randint(5, 60)),
    }
    return [
        (doc_id, "\n".join(generators[doc_id % 2]() for _ in range(rng.randint(1, 6))))
        for doc_id in range(300)
    ]


@pytest.fixture(scope="module")
def model(shared_session):
    labels_df = labels(shared_session, [(doc_id, doc_id % 2) for doc_id in range(300)])
    return fit_quality_model(
        documents(shared_session, generate_labelled_texts()), labels_df
    )


def test_crf_marginals_and_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    positions = np.array([0, 1, 2, 3, 4, 0, 0, 1, 2])
    features = rng.normal(size=(9, 2))
    crf = LinearChainCRF(rng.normal(size=(2, 3)), 0.7)
    labellings = np.array(list(product([0.0, 1.0], repeat=9)))
    self_transitions = (np.diff(labellings) == 0) @ (positions[1:] > 0).astype(int)
    weights = np.exp(
        labellings @ crf.evidence(features, positions) + crf.coupling * self_transitions
    )
    assert crf.marginals(features, positions) == pytest.approx(
        weights @ labellings / weights.sum()
    )

    loss, gradient = crf.loss(features, positions, labellings[99])
    assert loss == pytest.approx(-np.log(weights[99] / weights.sum()))
    for derivative, step in zip(gradient, 1e-7 * np.eye(7), strict=True):
        perturbed = LinearChainCRF(
            crf.weights + step[:-1].reshape(2, 3), crf.coupling + step[-1]
        )
        assert (
            perturbed.loss(features, positions, labellings[99])[0] - loss
        ) / 1e-7 == pytest.approx(derivative, abs=1e-4)


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    rng = random.Random(3)
    good_lines = [generate_prose(rng, 12) for _ in range(4)]
    bad_lines = [generate_garbled_text(rng, 25) for _ in range(4)]
    df = documents(spark, [(1, "\n".join([*good_lines, " ", *bad_lines]))])
    result = score_quality(score_lines(df, model), model).first()
    lengths = np.array([len(line) for line in good_lines + bad_lines])
    assert min(result.line_scores[:3]) > 0.9 and max(result.line_scores[5:]) < 0.1
    assert result.score == pytest.approx(lengths @ result.line_scores / lengths.sum())


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rng = random.Random(4)
    good_text = generate_prose(rng, 5)
    long_text = "\n".join(generate_prose(rng, 1) for _ in range(30_000))
    data = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, good_text),
        (4, good_text),
        (None, good_text),
        (5, long_text),
        (6, generate_garbled_text(rng, 99)),
    ]
    df = add_conflicting_columns(documents(spark, data), "score", "row")
    scored_df = score_quality(df, model)
    assert rows(scored_df.filter("score = 0"), "doc_id")[:3] == [(1,), (2,), (3,)]
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(data)
    filtered_df = filter_by_quality(df, model)
    assert rows(filtered_df) == rows(df.filter("doc_id IN (4, 5) OR doc_id IS NULL"))
    assert (
        "Exchange" not in get_executed_plan(filtered_df)
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert filter_by_quality(documents(spark, []), model).isEmpty()


def test_unusable_labels_produce_neutral_model(spark):
    df = documents(spark, [(1, "a"), (2, "b"), (3, None), (4, "")])
    neutral_model = fit_quality_model(
        df,
        labels(spark, [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (4, 0), (9, 0)]),
    )
    assert dict(rows(score_quality(df, neutral_model), "doc_id", "score")) == {
        1: 0.5,
        2: 0.5,
        3: 0,
        4: 0,
    }
    assert not fit_quality_model(documents(spark, []), labels(spark, [])).weights.any()


def test_capped_training_sample_is_independent_of_row_order(spark, model):
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(300)])
    data = generate_labelled_texts()
    model_a, model_b = (
        fit_quality_model(documents(spark, records), labels_df, 100, 200)
        for records in (data, data[::-1] * 2)
    )
    assert model_a.weights == pytest.approx(
        model_b.weights
    ) and model_a.weights != pytest.approx(model.weights)
