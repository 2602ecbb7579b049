from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from panelcast.llm.pigeonhole import choose_part_count
from panelcast.llm.queries import simhash_classes
from panelcast.llm.simhash import (
    HammingJoin,
    as_hex,
    compute_simhashes,
    deduplicate_by_simhash,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import values, with_settings

FINGERPRINTS_SCHEMA = "doc_id long, fingerprint long"


def compute_reference_simhash(text):
    words = split_words(text)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[n : n + 3]), 42) for n in starts], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_hamming_distances(fingerprints):
    return np.bitwise_count(
        fingerprints.view(np.uint64)[:, None] ^ fingerprints.view(np.uint64)
    )


def find_reference_components(fingerprints, max_distance=3):
    """Label each row with the smallest row index in its connected component."""
    adjacency = compute_hamming_distances(fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


@pytest.fixture(scope="module")
def fingerprints():
    """Return unrelated fingerprints, near and exact duplicates, and a chain of 1-4 bit flips."""
    rng = np.random.default_rng(0)

    def generate_flip_masks(count, bits):
        samples = (
            rng.choice(bits, rng.integers(1, 5), replace=False) for _ in range(count)
        )
        return np.array(
            [sum(1 << int(bit) for bit in sample) for sample in samples], np.uint64
        )

    unrelated = rng.integers(0, 2**64, 300, np.uint64)
    near_duplicates = unrelated[0] ^ generate_flip_masks(500, np.arange(1, 64, 2))
    chain = np.bitwise_xor.accumulate(generate_flip_masks(200, np.arange(64)))
    combined = np.concatenate([unrelated, near_duplicates, chain, unrelated[[1] * 200]])
    return rng.permutation(combined).view(np.int64)


def test_fingerprints_match_reference(docs_of):
    texts = [
        *EDGE_CASE_TEXTS,
        "a B",
        "A\tb  c",
        "a b c d",
        "x y z " * 50,
        generate_text(1),
        generate_text(2, 300_000),
    ]
    actual = values(
        compute_simhashes(docs_of(texts)).withColumn(
            "fingerprint", as_hex("fingerprint")
        )
    )
    assert actual == [
        (n, f"{compute_reference_simhash(text):016x}") for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "distance, layout",
    [(3, {}), (3, {"parts": 2, "tile_rows": 40}), (5, {"parts": 3}), (0, {"parts": 5})],
)
def test_pairs_and_classes_match_brute_force(
    spark, table, fingerprints, distance, layout
):
    df = table(enumerate(fingerprints.tolist()), FINGERPRINTS_SCHEMA)
    distinct = np.unique(fingerprints)
    distances = compute_hamming_distances(distinct)
    pairs = zip(*np.nonzero(np.triu(distances <= distance, 1)))
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        join = HammingJoin(df, distance, **layout)
        assert values(join.pairs()) == [
            (distinct[a], distinct[b], distances[a, b]) for a, b in pairs
        ]
        actual = values(join.classes(), "doc_id", "component_id")
    assert actual == list(enumerate(find_reference_components(fingerprints, distance)))


def test_plan_groups_correlated_bits_and_skips_them_at_minimum_cost(table):
    rng = np.random.default_rng(1)
    correlated_mask = np.uint64(0x1111111111111111)
    hashes = rng.integers(0, 2**64, 20_000, np.uint64) & ~correlated_mask
    hashes[::2] |= correlated_mask
    df = table(enumerate(hashes.view(np.int64).tolist()), FINGERPRINTS_SCHEMA)
    plan = HammingJoin(df, parts=4).plan
    assert sorted(plan.parts[0]) == list(range(0, 64, 4))

    thresholds = plan.thresholds(hashes[:50])
    costs = plan.costs(hashes[:50])
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 3 - 4 + 1).all()
    allocations = [steps for steps in product(range(5), repeat=4) if sum(steps) == 4]
    min_costs = np.min(
        [costs[range(4), steps].sum(axis=0) for steps in allocations], axis=0
    )
    actual_costs = np.take_along_axis(costs, thresholds[:, None] + 1, 1).sum(
        axis=(0, 1)
    )
    assert actual_costs == pytest.approx(min_costs)


def test_splits_skewed_bucket_into_small_tiles(table, fingerprints):
    join = HammingJoin(
        table(enumerate(fingerprints.tolist()), FINGERPRINTS_SCHEMA), tile_rows=20
    )
    assert max(count for _, count in values(join._tiles().groupBy("tile").count())) < 80


def test_part_count_decreases_with_corpus_size():
    assert [choose_part_count(10**power, 3) for power in (0, 5, 8, 10)] == [4, 4, 3, 2]


def test_handles_edge_case_rows_and_conflicting_columns(docs_of):
    text = generate_text(3, 3000)
    rows = [
        (1, None),
        (2, " "),
        (3, text),
        (3, text),
        (3, generate_text(4)),
        (None, generate_text(5)),
    ]
    rows += [(5, text.replace("a", "A")), (6, replace_random_words(text, 1, 0))]
    docs = compute_simhashes(
        add_conflicting_columns(docs_of(rows), "fingerprint words")
    )
    docs = add_conflicting_columns(docs, "component_id root node tile first_id")
    actual = values(HammingJoin(docs).classes(), "doc_id", "component_id")
    assert actual == [(1, 1), (2, 1), (3, 3), (3, 3), (3, 3), (5, 3), (6, 3)]


def test_handles_empty_input(docs_of):
    join = HammingJoin(compute_simhashes(docs_of([])))
    assert join.classes().isEmpty() and join.pairs().isEmpty()
    assert deduplicate_by_simhash(docs_of([])).isEmpty()


def test_deduplicate_keeps_one_id_per_class_and_preserves_columns(docs_of):
    text = generate_text(3, 3000)
    retained = [
        (1, None),
        (3, text),
        (4, text),
        (4, generate_text(4)),
        (None, text),
        (7, generate_text(5)),
    ]
    duplicates = [
        (2, " "),
        (5, text.replace("a", "A")),
        (6, replace_random_words(text, 1, 0)),
        (8, generate_text(4)),
    ]
    docs, expected = (
        add_conflicting_columns(
            docs_of(rows).toDF("key", "body"), "doc_id leads fingerprint"
        )
        for rows in (duplicates + retained, retained)
    )
    actual = deduplicate_by_simhash(docs, id_column="key", text_column="body")
    assert actual.columns == docs.columns and values(actual) == values(expected)


def test_query_matches_brute_force(spark, small_dir, small_documents):
    hashes = [compute_reference_simhash(doc["text"]) for doc in small_documents]
    ids = [doc["doc_id"] for doc in small_documents]
    labels = find_reference_components(np.array(hashes, "u8"))
    expected = [
        (doc_id, f"{simhash:016x}", ids[label])
        for doc_id, simhash, label in zip(ids, hashes, labels)
    ]
    assert values(simhash_classes(spark, small_dir)) == expected
