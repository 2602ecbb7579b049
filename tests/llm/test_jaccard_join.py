import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import jaccard_join
from panelcast.llm.count_tree import CountTree, count_vectors
from panelcast.llm.jaccard_join import JaccardJoin
from panelcast.llm.parity import parity_signature, iter_candidate_pairs
from panelcast.llm.queries import near_duplicate_classes
from panelcast.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from panelcast.llm.text import shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    shingles_of,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, values


def brute_force_jaccard_join(texts, threshold, width=5):
    """Return the near-duplicate classes and all matching pairs with their Jaccard similarity."""
    sets = [shingles_of(text, width) for text in texts]
    classes, pairs = list(range(len(sets))), []
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            pairs.append((a, b, len(left & right) / len(left | right)))
            low, high = sorted([classes[a], classes[b]])
            classes = [low if label == high else label for label in classes]
    return [(n, len(sets[n]), classes[n]) for n in range(len(sets))], pairs


def generate_near_duplicate_texts():
    base = generate_text("base", 120)
    words = generate_text("drift", 400).split()
    lines = [generate_text(n, 25) for n in range(7)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", base.upper(), base, base]
    texts += [replace_random_words(base, n % 5, n) for n in range(90)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 11)]
    texts += [" ".join(random.Random(n).sample(lines, 4)) for n in range(50)]
    texts += [f"{lines[0]} {generate_text(n, 12)}" for n in range(100, 130)]
    texts += [
        generate_text("long", 9000),
        replace_random_words(generate_text("long", 9000), 200, 0),
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_count_tree_finds_all_matches_and_prunes_unrelated_texts():
    texts = [
        replace_random_words(generate_text(n % 60, 80), n // 60 % 3, n)
        for n in range(300)
    ]
    shingles, offsets = shingle_sets(pa.array(texts))
    vectors = count_vectors(shingles, offsets)
    sizes = np.diff(offsets)
    tree = CountTree(vectors, sizes)
    candidates = {
        (a, b)
        for a in range(300)
        for b in tree.search(vectors[a], sizes[a], Fraction(3, 4))
    }
    assert {
        (a, b) for a, b, _ in brute_force_jaccard_join(texts, 0.75)[1]
    } <= candidates
    assert all(a % 60 == b % 60 for a, b in candidates)


@pytest.mark.parametrize(
    "threshold, width, layout",
    [
        (0.75, 5, {}),
        (0.75, 5, {"block_bytes": 90_000, "page_shingles": 900}),
        (0.5, 2, {}),
    ],
)
def test_classes_pairs_and_copies_match_brute_force(docs_of, threshold, width, layout):
    texts = generate_near_duplicate_texts()
    classes, pairs = brute_force_jaccard_join(texts, threshold, width)
    canonical_ids = {b: a for a, b, similarity in reversed(pairs) if similarity == 1}
    join = JaccardJoin(docs_of(texts), threshold, width, **layout)
    assert values(join.classes()) == classes
    assert values(join.copies()) == sorted(canonical_ids.items())
    assert values(join.pairs()) == [
        pair for pair in pairs if not canonical_ids.keys() & pair[:2]
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(3, 4), Fraction(1)])
def test_parity_filter_has_no_false_negatives_across_set_sizes(threshold):
    word_lists = [generate_text(n, 300).split() for n in range(3)]
    texts = [
        " ".join(words[:length]) for length in range(300, 4, -7) for words in word_lists
    ] * 2
    shingles, offsets = shingle_sets(pa.array(texts))
    signatures = pa.chunked_array(
        [[parity_signature(hashes) for hashes in np.split(shingles, offsets[1:-1])]]
    )
    is_query = np.arange(len(texts)) % 2 == 0
    batches = iter_candidate_pairs(signatures, np.diff(offsets), is_query, threshold)
    candidates = {pair for batch in batches for pair in zip(*batch)}
    expected = {
        (a, b)
        for a, b, _ in brute_force_jaccard_join(texts, threshold)[1]
        if is_query[a] > is_query[b]
    }
    assert expected and expected <= candidates
    assert threshold < 0.5 or all(a % 3 == b % 3 for a, b in candidates)


def test_search_input_bytes_scale_linearly_for_templated_texts(docs_of, monkeypatch):
    passages = [generate_text(n, 25) for n in range(40)]
    samples = [random.Random(n).sample(passages, 6) for n in range(16_000)]
    search_spy = Mock(wraps=jaccard_join._searches)
    input_bytes = []
    monkeypatch.setattr(jaccard_join, "_searches", search_spy)
    for size in 8000, 16_000:
        search_spy.reset_mock()
        classes = JaccardJoin(
            docs_of([" ".join(sample) for sample in samples[:size]])
        ).classes()
        input_bytes.append(
            sum(call.args[0].toArrow().nbytes for call in search_spy.call_args_list)
        )
    assert input_bytes[1] <= 2.5 * input_bytes[0]
    # Texts with all six passages in common share 126 of at most 166 shingles, above the
    # threshold. Texts with five in common share at most 121 of 171, below it.
    first_ids = {}
    expected = [
        (n, 146, first_ids.setdefault(frozenset(sample), n))
        for n, sample in enumerate(samples)
    ]
    assert values(classes) == expected and len(first_ids) < len(samples)


def test_similarity_threshold_is_inclusive(docs_of):
    words = generate_text(0, 12).split()
    other_words = generate_text(1, 15).split()
    texts = [
        " ".join(part) for part in (words, words[:10], other_words, other_words[:12])
    ]
    assert values(JaccardJoin(docs_of(texts)).classes()) == [
        (0, 8, 0),
        (1, 6, 0),
        (2, 11, 2),
        (3, 8, 3),
    ]


def test_handles_edge_case_ids_and_conflicting_columns(docs_of):
    text = generate_text(1)
    docs = docs_of(
        [
            (7, text),
            (7, text),
            (None, text),
            (-3, replace_random_words(text, 1, 0)),
            (9, None),
        ]
    )
    classes = JaccardJoin(
        add_conflicting_columns(docs, "block page label prefix digest")
    ).classes()
    assert values(classes) == [(-3, 56, -3), (7, 56, -3), (7, 56, -3), (9, 0, 9)]


def test_handles_empty_input(docs_of):
    join = JaccardJoin(docs_of([]))
    assert join.classes().isEmpty() and join.pairs().isEmpty()


def test_query_matches_sql(spark, small_dir, small_sql):
    assert_matches_sql(
        near_duplicate_classes(spark, small_dir), small_sql, NEAR_DUPLICATE_CLASSES
    )
