from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm.knapsack import fit_budget
from panelcast.llm.mixing import apply_mix, plan_mix
from panelcast.llm.queries import source_mix
from tests.llm.support import add_conflicting_columns, split_words
from tests.support import values, with_settings

SCHEMA = "doc_id long, source string, tokens long"


def compute_reference_targets(sizes, weights, budget):
    """Split the budget by weight, cap sources at twice their size and redistribute the excess."""
    capped = {}
    while True:
        uncapped = [name for name in sizes if name not in capped]
        scale = (budget - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped


def sum_taken_by_source(plan):
    return values(
        plan.groupBy("source", "source_size", "target").agg(
            F.sum("taken").alias("taken")
        )
    )


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), max_size=4), st.floats(0, 1)
)
def test_knapsack_minimizes_budget_error(histogram, budget_share):
    lengths = np.array([*histogram], int)
    counts = np.array([*histogram.values()], int)
    budget = int(budget_share * (lengths @ counts))
    quotas = fit_budget(lengths, counts, budget)
    errors = (
        abs(lengths @ candidate - budget)
        for candidate in product(*(range(n + 1) for n in counts))
    )
    assert np.all((0 <= quotas) & (quotas <= counts))
    assert abs(lengths @ quotas - budget) == min(errors)


@settings(max_examples=200)
@given(
    st.dictionaries(
        st.integers(3000, 20_000), st.integers(5, 40), min_size=1, max_size=5
    ),
    st.floats(0.3, 1),
    st.integers(0, 9),
)
def test_knapsack_finds_nearest_subset_sum_for_large_budgets(
    histogram, budget_share, seed
):
    lengths = np.array([*histogram])
    counts = np.array([*histogram.values()])
    budget = int(budget_share * (lengths @ counts))
    sums_bitset = 1
    for length in lengths.repeat(counts).tolist():
        sums_bitset |= sums_bitset << length
    sum_below = (sums_bitset & (2 << budget) - 1).bit_length() - 1
    upper_bits = sums_bitset >> budget
    sum_above = budget + (upper_bits & -upper_bits).bit_length() - 1
    quotas = fit_budget(lengths, counts, budget, seed)
    assert np.all((0 <= quotas) & (quotas <= counts))
    assert lengths @ quotas == (
        sum_below if budget - sum_below <= sum_above - budget else sum_above
    )


@pytest.mark.parametrize(
    "lengths, counts, budget",
    [
        ([5342, 15_070, 18_043], [5, 5, 16], 294_382),
        ([19_999, 20_000], [10**6, 10**6], 10**10 + 7777),
        ([*range(3, 3000, 3), 3001, 3004], [50] * 999 + [1, 1], 3 * 10**6 + 2),
    ],
)
def test_budgets_requiring_many_swaps_are_met_exactly(lengths, counts, budget):
    assert lengths @ fit_budget(np.array(lengths), np.array(counts), budget) == budget


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = 10**9 // lengths
    budget = int(lengths @ counts * 0.37)
    quotas = fit_budget(lengths, counts, budget)
    assert lengths @ quotas == budget and np.abs(quotas / counts - 0.37).max() < 0.001


def test_plan_mix_handles_capped_and_null_sources(table):
    rows = [
        (0, "a", 5),
        (1, "é", 30),
        (2, "é", 20),
        (3, None, 7),
        (4, None, 38),
        (5, "a", None),
    ]
    plan = plan_mix(table(rows, SCHEMA), F.col("tokens"), (3, 1, 2), 1.5)
    assert sum_taken_by_source(plan) == [
        (None, 45, 90, 90),
        ("a", 5, 10, 10),
        ("é", 50, 50, 50),
    ]
    assert values(plan, "doc_id", "copies") == [
        (0, 2),
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
        (5, 0),
    ]


def test_sampling_skewed_lengths_depends_on_seed_not_partitioning(table):
    docs = table([(n, "hot", 10 if n % 4 else n % 37) for n in range(4000)], SCHEMA)
    baseline, repartitioned, reseeded = (
        values(
            plan_mix(df, F.col("tokens"), [1], 0.3, seed=seed),
            "doc_id",
            "taken",
            "target",
        )
        for df, seed in [(docs, 0), (docs.repartition(7), 0), (docs, 1)]
    )
    assert baseline == repartitioned != reseeded
    assert (
        sum(row[1] for row in baseline)
        == sum(row[1] for row in reseeded)
        == round(baseline[0][2])
    )


def test_handles_named_weights_edge_case_rows_and_conflicting_columns(table):
    rows = [
        (1, "a", 4),
        (1, "a", 4),
        (None, "a", 2),
        (2, "b", 9),
        (3, None, -1),
        (4, "a", 0),
    ]
    docs = add_conflicting_columns(table(rows, SCHEMA), "size key copies id row")
    plan = plan_mix(
        docs, F.col("tokens"), {"a": 1, None: 1}, budget_share=5, max_repeats=3
    )
    assert sum_taken_by_source(plan) == [
        (None, 0, 0, 0),
        ("a", 10, 30, 30),
        ("b", 9, 0, 0),
    ]
    mixed = apply_mix(docs, plan)
    assert (
        mixed.columns == docs.columns
        and values(mixed, "doc_id", "row") == [(1, "clash")] * 6
    )


def test_assigns_weights_in_source_name_order_across_partitions(spark, table):
    sizes = {f"{'aZé中'[n % 4]}{n}": 1 + n * n % 97 for n in range(300)} | {None: 40}
    names = [*sorted(sizes.keys() - {None}), None]
    weights = {name: (0.3, 0.1, 0.2)[n % 3] for n, name in enumerate(names)}
    docs = table([(n, *source) for n, source in enumerate(sizes.items())], SCHEMA)
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = plan_mix(docs, F.col("tokens"), (0.3, 0.1, 0.2), 1.5)
    expected = compute_reference_targets(sizes, weights, 1.5 * sum(sizes.values()))
    assert dict(values(plan, "source", "target")) == pytest.approx(expected)


def test_handles_empty_input(table):
    assert plan_mix(table([], SCHEMA), F.col("tokens"), [1]).isEmpty()


def test_query_meets_redistributed_targets(spark, small_dir, small_documents):
    sizes = {doc["doc_id"]: len(split_words(doc["text"])) for doc in small_documents}
    totals = dict.fromkeys(sorted(doc["source"] for doc in small_documents), 0)
    for doc in small_documents:
        totals[doc["source"]] += sizes[doc["doc_id"]]
    weights = {name: (3, 1, 2)[n % 3] for n, name in enumerate(totals)}
    targets = compute_reference_targets(totals, weights, 1.5 * sum(sizes.values()))

    plan = source_mix(spark, small_dir)
    assert values(plan, "doc_id", "size") == sorted(sizes.items())
    assert plan.where("taken NOT IN (0, size, 2 * size)").isEmpty()
    for name, size, target, taken in sum_taken_by_source(plan):
        assert (size, target) == (totals[name], pytest.approx(targets[name]))
        assert taken == pytest.approx(target, rel=0.01)
