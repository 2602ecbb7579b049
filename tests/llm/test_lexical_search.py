import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelcast.llm.arrays import lengths_to_offsets
from panelcast.llm.lexical_search import Bm25, rank_documents
from panelcast.llm.norm_buckets import NormBucketSearch, SparseVectors
from panelcast.llm.queries import benchmark_matches
from panelcast.llm.queries_sql import BENCHMARK_MATCHES
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_matches_sql, values

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_reference_ranking(docs, items, k=10, k1=8, b=90):
    """Return the top k documents for each item by scoring every pair with BM25."""
    bags = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    total_terms = sum(bag.total() for _, bag in bags)
    query_terms = defaultdict(set)
    ranking = []
    for item_id, text in items:
        query_terms[item_id].update(tokenize(text))

    def score_term(bag, term):
        idf = math.floor(
            1000 * math.log((2 * len(bags) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 100 - b + b * bag.total() * len(bags) // total_terms
        return idf * (10**9 * bag[term] // (1000 * bag[term] + k1 * length_norm))

    for item_id, terms in sorted(query_terms.items()):
        scores = [
            (-sum(score_term(bag, t) for t in terms & bag.keys()), doc_id)
            for doc_id, bag in bags
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        ranking += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in top_k
            if neg_score
        ]
    return ranking


def to_sparse_vectors(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseVectors(
        lengths_to_offsets((matrix > 0).sum(axis=1)), columns, matrix[rows, columns]
    )


def test_norm_and_coordinate_pruning_returns_exact_top_k():
    rng = np.random.default_rng(0)
    scales = rng.lognormal(8, 1, (6000, 1))
    vectors = (rng.random((6000, 60)) * scales * (rng.random((6000, 60)) < 0.2)).astype(
        np.int64
    )
    queries = rng.integers(1, 1000, (50, 60)) * (rng.random((50, 60)) < 0.2)
    search = NormBucketSearch(to_sparse_vectors(queries), 5, bucket_rows=64)
    for ids in np.split(np.arange(6000), 2):
        search.offer(ids, to_sparse_vectors(vectors[ids]))

    scores = queries @ vectors.T
    expected_ids = np.argsort(-scores, kind="stable")[:, :5]
    _, ids, actual_scores = search.matches()
    assert np.array_equal(ids, expected_ids.ravel())
    assert np.array_equal(
        actual_scores, np.take_along_axis(scores, expected_ids, 1).ravel()
    )
    assert search.bounded < 0.2 * scores.size and search.scored < 0.2 * search.bounded


def test_orders_scores_exactly_beyond_double_precision():
    search = NormBucketSearch(to_sparse_vectors(np.array([[2**30, 1]])), 1)
    search.offer(
        np.arange(3), to_sparse_vectors(np.array([[2**30, 1], [2**30, 2], [2**30, 0]]))
    )
    assert [column.tolist() for column in search.matches()] == [[0], [1], [2**60 + 2]]


@pytest.mark.parametrize(
    "k, scoring, layout",
    [(10, Bm25(), {}), (3, Bm25(12, 75), {"bucket_rows": 7, "block_terms": 90})],
)
def test_ranking_matches_brute_force_with_many_duplicates(
    table, docs_of, k, scoring, layout
):
    rng = random.Random(2)
    words = [f"W{n}é" for n in range(300)]
    weights = [1 / rank for rank in range(1, 301)]

    def generate_zipf_text(max_words):
        return ", ".join(rng.choices(words, weights, k=rng.randint(1, max_words)))

    duplicate_text = generate_zipf_text(40)
    docs = [
        (600 - n, generate_zipf_text(200) if n % 3 else duplicate_text)
        for n in range(600)
    ]
    items = [(0, duplicate_text), *((n, generate_zipf_text(12)) for n in range(1, 30))]
    actual = rank_documents(
        docs_of(docs).repartition(3), table(items, ITEMS_SCHEMA), k, scoring, **layout
    )
    assert values(actual) == compute_reference_ranking(
        docs, items, k, scoring.k1_tenths, scoring.b_percent
    )


def test_handles_edge_case_rows_and_conflicting_columns(table, docs_of):
    docs = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (9, "ONE two_12 " * 40_000)]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "two"),
        (8, "unheard"),
        (9, "one " * 50_000),
    ]
    conflicting_names = "score rank term terms counts length block"
    actual = rank_documents(
        add_conflicting_columns(
            docs_of([*docs, (None, "one")]), f"item_id {conflicting_names}"
        ),
        add_conflicting_columns(
            table([*items, (None, "one")], ITEMS_SCHEMA), f"doc_id {conflicting_names}"
        ),
    )
    assert values(actual) == compute_reference_ranking(docs, items)


def test_term_in_every_document_can_have_zero_idf(table, docs_of):
    assert rank_documents(
        docs_of(["the"] * 600), table([(1, "the")], ITEMS_SCHEMA)
    ).isEmpty()


def test_length_normalization_does_not_overflow_on_large_corpus():
    damping = Bm25().damping(np.array([10**8]), 5 * 10**10, 15 * 10**12)
    assert damping.tolist() == [8 * (10 + 3 * 10**7)]


def test_handles_empty_inputs(table, docs_of):
    for docs, items in ([], [(1, "a")]), (["a"], []), ([None, "!"], [(1, "a")]):
        assert rank_documents(docs_of(docs), table(items, ITEMS_SCHEMA)).isEmpty()


def test_query_matches_brute_force(spark, small_dir, small_documents):
    items = pq.read_table(f"{small_dir}/benchmark.parquet").to_pydict()
    docs = [(doc["doc_id"], doc["text"]) for doc in small_documents]
    expected = compute_reference_ranking(docs, zip(items["item_id"], items["text"]))
    assert values(benchmark_matches(spark, small_dir)) == expected


def test_query_matches_sql(spark, small_dir, small_sql):
    assert_matches_sql(
        benchmark_matches(spark, small_dir), small_sql, BENCHMARK_MATCHES
    )
