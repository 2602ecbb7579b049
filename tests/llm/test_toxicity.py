import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingSettings,
)
from panelcast.llm.queries import document_toxicity
from panelcast.llm.text import hash_spans
from panelcast.llm.toxicity import HASH_BITS, ToxicityModel, hashed_terms
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

LABELS_SCHEMA = "doc_id long, toxic int"


def scores(docs_of, model, texts):
    rows = (
        docs_of(texts).select("doc_id", model.score("text")).orderBy("doc_id").collect()
    )
    return np.array([row[1] for row in rows])


def test_factorization_machine_matches_explicit_pairwise_sum():
    weights = np.random.default_rng(0).normal(size=(6, 4)).astype(np.float32)
    row = {0: 0.5, 2: -1.0, 5: 0.25}
    logit = compute_reference_logit(0.3, weights, row)
    rows = SparseRows(
        np.array([*row]), np.float32([*row.values()]), np.array([0, 0, 3, 3])
    )
    actual = FactorizationMachine(0.3, weights).probabilities(rows)
    assert actual == pytest.approx(
        1 / (1 + np.exp(-np.array([0.3, logit, 0.3]))), rel=1e-5
    )


def plain_terms(text):
    """Return the reference feature value for each hash bucket, hashing one term at a time."""
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    terms = words + [word[:5] for word in words if len(word) > 5]
    spans = (
        (np.frombuffer(term, np.uint8), np.r_[0], np.r_[len(term)]) for term in terms
    )
    counts = Counter(int(hash_spans(*span)[0]) >> 64 - HASH_BITS for span in spans)
    return {bucket: (count / len(terms)) ** 0.5 for bucket, count in counts.items()}


def compute_reference_logit(bias, weights, row):
    interactions = (
        weights[i, 1:] @ weights[j, 1:] * row[i] * row[j]
        for i, j in combinations(row, 2)
    )
    return bias + sum(weights[i, 0] * x for i, x in row.items()) + sum(interactions)


def test_end_to_end_scores_match_reference(docs_of):
    texts = [
        *EDGE_CASE_TEXTS,
        "Longer, LONGEST long-longer",
        *(generate_text(n, 20, "abcé") for n in range(9)),
    ]
    buckets = np.unique(hashed_terms(pa.array(texts)).features)[::2]
    weights = (
        np.random.default_rng(1).normal(0, 0.5, (len(buckets), 4)).astype(np.float32)
    )
    feature_rows = (
        {n: terms[bucket] for n, bucket in enumerate(buckets) if bucket in terms}
        for terms in map(plain_terms, texts)
    )
    expected = [
        1 / (1 + np.exp(-compute_reference_logit(-1, weights, row)))
        for row in feature_rows
    ]
    model = ToxicityModel(buckets, FactorizationMachine(-1, weights))
    assert scores(docs_of, model, texts) == pytest.approx(expected, rel=1e-4)


def test_training_step_matches_numerical_gradient():
    feature_rows = [{0: 0.5, 1: 1.0, 2: 0.7}, {1: 0.3, 2: 0.9}]
    labels = np.array([1, 0])
    rows = SparseRows(
        np.r_[0, 1, 2, 1, 2], np.float32([0.5, 1, 0.7, 0.3, 0.9]), np.r_[0, 3, 5]
    )
    hyperparams = {
        "factors": 2,
        "min_steps": 0,
        "rate": 1,
        "factor_rate": 1,
        "dropout": 0,
    }
    before, after = (
        FactorizationMachine.fit(
            rows, labels, np.ones(3), TrainingSettings(epochs=n, **hyperparams)
        )
        for n in (0, 1)
    )

    def loss(weights):
        logits = np.array(
            [compute_reference_logit(before.bias, weights, row) for row in feature_rows]
        )
        return (np.logaddexp(0, logits) - labels * logits).sum()

    deltas = 1e-6 * np.eye(9).reshape(9, 3, 3)
    gradients = (
        np.array(
            [
                loss(before.table + delta) - loss(before.table - delta)
                for delta in deltas
            ]
        )
        / 2e-6
    )
    updates = (before.table - after.table).ravel()
    assert updates == pytest.approx(gradients / np.sqrt(0.01 + gradients**2), rel=1e-3)


def test_learns_feature_interactions_that_linear_model_misses(table, docs_of):
    # Synthetic phrases: each word is equally common in both classes, so only pairs are predictive.
    phrases = [
        "banish martians",
        "banish cruelty",
        "welcome martians",
        "welcome cruelty",
    ]
    targets = np.array([1, 0, 0, 1] * 200)
    texts = [f"{generate_text(n, 4, 'xy')} {phrases[n % 4]}" for n in range(800)]
    labels = table(enumerate(targets[:600].tolist()), LABELS_SCHEMA)

    def compute_held_out_accuracy(settings):
        model = ToxicityModel.fit(docs_of(texts), labels, training=settings)
        return np.mean((scores(docs_of, model, texts[600:]) > 0.5) == targets[600:])

    assert compute_held_out_accuracy(TrainingSettings()) > 0.97
    assert compute_held_out_accuracy(TrainingSettings(factors=0)) < 0.8


def test_fit_is_deterministic_with_capped_sample_and_edge_case_rows(table, docs_of):
    # "blockhead" is the placeholder toxic term in this test.
    texts = [
        generate_text(n, 30, "abc") + " Blockhead!" * (n % 10 == 0) for n in range(500)
    ] + EDGE_CASE_TEXTS
    label_rows = [(n, int(n % 10 == 0 and n < 500)) for n in range(len(texts))]
    labels = table(
        [*label_rows, *label_rows[:9], (None, 1), (1, None), (2, 7), (10**6, 1)],
        LABELS_SCHEMA,
    )
    docs = add_conflicting_columns(
        docs_of([*enumerate(texts), (0, texts[0]), (None, "no id")]), "id label terms"
    )
    eval_texts = [
        f"{generate_text(-1, 30, 'abc')} blockheads",
        generate_text(-2, 30, "abc"),
        *EDGE_CASE_TEXTS,
    ]
    baseline, repartitioned = (
        scores(docs_of, ToxicityModel.fit(df, labels, rows_per_class=100), eval_texts)
        for df in (docs, docs.repartition(5))
    )
    assert np.array_equal(baseline, repartitioned)
    assert baseline[0] > 0.5 and np.all((0 <= baseline[1:]) & (baseline[1:] < 0.3))


@pytest.mark.parametrize(
    "marks, score", [([], 0.1), ([(0, 0)], 0.05), ([(0, 1)], 0.55)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    table, docs_of, marks, score
):
    model = ToxicityModel.fit(docs_of(["some text"]), table(marks, LABELS_SCHEMA))
    assert scores(docs_of, model, ["some text", None]) == pytest.approx([score, score])
    assert len(scores(docs_of, model, [])) == 0


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = pq.read_table(f"{data_dir}/sf0.1/labels.parquet").to_pandas()
    scored = document_toxicity(spark, f"{data_dir}/sf0.1").toArrow().to_pandas()
    held_out = scored[scored.held_out].merge(labels)
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.95
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.01
