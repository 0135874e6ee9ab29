"""Tests for the quality classifier. Low-quality samples are made by corrupting synthetic text."""

from itertools import product
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from rosterlens.llm import chain_crf, quality_classifier
from rosterlens.llm.chain_crf import ChainCrf, NotConvergedWarning
from rosterlens.llm.line_features import extract_line_features
from rosterlens.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.made_up import (
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = pa.struct([("doc_id", pa.int64()), ("label", pa.int32())])
INPUTS = np.random.default_rng(0).normal(size=(8, 3))
CHAINS = np.array([0, 0, 0, 0, 1, 2, 2, 2])
QUALITY_LABELS = np.array([1, 1, 0, 1, 0, 0, 0, 1], bool)
CRF_PARAMS = np.array([0.7, -1.2, 0.4, 1.5])


def clean(seed, lines):
    return "\n".join(
        generate_text(f"{seed} {n}", 8 + 5 * n).capitalize() + "." for n in range(lines)
    )


def junk(seed, lines):
    text = clean(seed, lines)
    return text.replace(" ", "### ") if seed % 2 else text.upper().replace(" ", "!! ")


def loss_at(params):
    return ChainCrf(params[:-1], params[-1]).loss(INPUTS, CHAINS, QUALITY_LABELS)


def test_marginals_and_likelihood_match_exhaustive_enumeration():
    labellings = np.array(list(product([False, True], repeat=len(CHAINS))))
    agreements = (
        (labellings[:, 1:] == labellings[:, :-1]) & (np.diff(CHAINS) == 0)
    ).sum(axis=1)
    probs = np.exp(labellings @ INPUTS @ CRF_PARAMS[:-1] + CRF_PARAMS[-1] * agreements)
    probs /= probs.sum()
    marginals = ChainCrf(CRF_PARAMS[:-1], CRF_PARAMS[-1]).marginals(INPUTS, CHAINS)
    assert marginals == pytest.approx(probs @ labellings)
    assert loss_at(CRF_PARAMS)[0] == pytest.approx(
        -np.log(probs[(labellings == QUALITY_LABELS).all(axis=1)][0])
    )


def test_gradient_matches_finite_differences():
    expected = [
        (loss_at(CRF_PARAMS + h)[0] - loss_at(CRF_PARAMS - h)[0]) / 2e-6
        for h in 1e-6 * np.eye(4)
    ]
    assert loss_at(CRF_PARAMS)[1] == pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, (clean if n % 3 else junk)(n, 1 + n % 7)) for n in range(240)
    ] + make_edge_case_rows()
    labels = [(n, int(n % 3 > 0)) for n in range(240)]
    labels += [
        (1, 1),
        (2, 0),
        (None, 0),
        (4, None),
        (5, 7),
        (777, 1),
        (9001, 0),
        (9004, 1),
    ]
    documents = with_conflicting_columns(table(spark, rows))
    return fit_quality_model(documents, table(spark, labels, LABELS_SCHEMA))


def test_classifies_unseen_documents(spark, model):
    rows = [(n, (clean if n % 3 else junk)(n, 1 + n % 5)) for n in range(1000, 1090)]
    scores = score_quality(table(spark, rows), model).collect()
    assert all((row["score"] > 0.5) == (row["doc_id"] % 3 > 0) for row in scores)
    assert model.cohesion > 0


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    text = f"{clean(1, 4)}\n\n{junk(1, 3)}\n{clean(2, 3)}"
    actual = score_quality(table(spark, [(1, text)]), model).first()
    assert [round(score) for score in actual["line_scores"]] == [
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    lengths = [len(line.encode()) for line in text.split("\n") if line]
    assert actual["score"] == pytest.approx(
        np.average(actual["line_scores"], weights=lengths)
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    actual = score_quality(
        with_conflicting_columns(table(spark, make_edge_case_rows())), model
    ).collect()
    assert len(actual) == len(make_edge_case_rows())
    assert all(0 <= row["score"] <= 1 for row in actual)
    scores = {row["doc_id"]: row["score"] for row in actual}
    assert [scores[9002], scores[9003]] == pytest.approx([scores[9001]] * 2)
    assert scores[-(2**63)] == pytest.approx(scores[2**63 - 1])


def test_model_fitted_without_labels_returns_neutral_score(spark):
    documents = table(spark, [(1, clean(1, 3))])
    model = fit_quality_model(documents, table(spark, [], LABELS_SCHEMA))
    assert score_quality(documents, model).first()["score"] == 0.5


def sampled_lines(spark, rows, **bounds):
    labels = table(spark, [(row[0], 1) for row in rows], LABELS_SCHEMA)
    with mock.patch.object(quality_classifier, "_fit_to_lines") as mock_fit:
        fit_quality_model(table(spark, rows), labels, **bounds)
    return mock_fit.call_args.args[0].to_pandas()


@pytest.mark.parametrize(
    "bounds, lines_by_document",
    [
        ({"max_documents": 7}, [10] * 7),
        ({"max_lines": 125}, [6] * 20),
        ({"max_documents": 50, "max_lines": 3}, [1] * 3),
    ],
)
def test_sampling_respects_limits_with_equal_lines_per_document(
    spark, bounds, lines_by_document
):
    lines = sampled_lines(spark, [(n, clean(n, 10)) for n in range(20)], **bounds)
    assert list(lines.doc_key.value_counts()) == lines_by_document


def test_samples_lines_from_throughout_long_document(spark):
    text = "first half\n" * 5000 + "Second half\n" * 5000
    lines = sampled_lines(spark, [(1, text)], max_lines=800)
    starts_in_lower_case = np.stack(lines.features)[:, -1]
    assert len(lines) == 800 and 0.35 < starts_in_lower_case.mean() < 0.65


def test_very_long_labelled_document_does_not_dominate_training(spark):
    rows = [(n, (clean if n % 3 else junk)(n, 1 + n % 7)) for n in range(340)]
    rows[0] = (0, "\n".join(f"item {n}" for n in range(60_000)))
    labels = table(spark, [(n, int(n % 3 > 0)) for n in range(240)], LABELS_SCHEMA)
    model = fit_quality_model(table(spark, rows), labels)
    scores = score_quality(table(spark, rows[240:]), model).collect()
    assert sum((row["score"] >= 0.3) == (row["doc_id"] % 3 > 0) for row in scores) >= 95


def test_fit_warns_when_not_converged(monkeypatch):
    monkeypatch.setattr(chain_crf, "_MOST_STEPS", 1)
    with pytest.warns(NotConvergedWarning):
        ChainCrf.fit(INPUTS, CHAINS, QUALITY_LABELS)


def test_line_features_match_hand_computed_values():
    lines = extract_line_features(
        ["go go É 7#!\n\n Two words. \nTwo words.".encode(), b"Two words."]
    )
    # Character ratios (other, space, lower, upper, digit, symbol, pause punctuation, exclamation,
    # non-ASCII); word repetition ratios (consecutive, within the line, in passages); scaled word
    # count and mean word length; flags (duplicate line, final full stop, lowercase start).
    first = [
        *np.array([0, 3, 4, 0, 1, 1, 0, 1, 1]) / 11,
        1 / 4,
        2 / 4,
        0,
        np.log(5) / 8,
        2 / 16,
    ]
    other = [
        *np.array([0, 1, 7, 1, 0, 0, 1, 0, 0]) / 10,
        0,
        0,
        0,
        np.log(3) / 8,
        4.5 / 16,
    ]
    first = [*first, 0, 0, 1]
    repeated = [*other, 1, 1, 0]
    unique = [*other, 0, 1, 0]
    expected = [
        first + first + repeated,
        repeated + first + repeated,
        repeated * 3,
        unique * 3,
    ]
    np.testing.assert_allclose(lines.features, expected, atol=1e-7)
    assert (lines.owners.tolist(), lines.lengths.tolist()) == (
        [0, 0, 0, 1],
        [12, 10, 10, 10],
    )
