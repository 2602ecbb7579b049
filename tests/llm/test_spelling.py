import random
import re
from collections import Counter
from itertools import combinations, permutations

import pyarrow as pa
import pytest

from panelcast.llm import spelling
from panelcast.llm.spelling import (
    PartEnum,
    group_variants,
    extract_words,
    find_one_edit_pairs,
    normalize_spelling,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    is_one_edit_apart,
    find_reference_variants,
    add_conflicting_columns,
)
from tests.support import values


@pytest.fixture(scope="module")
def occurrences_of(table):
    return lambda counts: table(
        [(word,) for word in Counter(counts).elements()], "word string"
    )


def generate_words(count, alphabet="abé中🙂"):
    rng = random.Random(count)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)}
    )


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(1, 3), PartEnum(2, 4), PartEnum(3, 1)]
)
def test_letter_vectors_within_distance_two_share_a_signature(scheme):
    words = generate_words(300, "abcdeé中🙂")
    signatures = dict(zip(words, map(set, scheme.signatures(pa.array(words)).tolist())))
    for left, right in combinations(words, 2):
        if (Counter(left) - Counter(right)).total() + (
            Counter(right) - Counter(left)
        ).total() <= 2:
            assert signatures[left] & signatures[right]


def test_unrelated_words_rarely_share_a_signature():
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(300)
    ]
    signatures = map(set, PartEnum().signatures(pa.array(words)).tolist())
    collisions = [bool(left & right) for left, right in combinations(signatures, 2)]
    assert sum(collisions) < 0.01 * len(collisions)


@pytest.mark.parametrize("layout", [{}, {"scheme": PartEnum(2, 2), "group_words": 3}])
def test_groups_match_brute_force(occurrences_of, layout):
    rng = random.Random(1)
    counts = {word: rng.choice([1, 2, 2, 4, 9, 20, 45]) for word in generate_words(700)}
    actual = group_variants(occurrences_of(counts), 2, 2, 2, **layout)
    assert values(actual) == find_reference_variants(counts, 2, 2, 2)


def test_grouping_handles_chains_ties_and_exact_dominance_ratio(occurrences_of):
    counts = {
        "colour": 5,
        "colourr": 1,
        "coloor": 25,
        "colouz": 25,
        "caloor": 125,
        "galoor": 624,
    }
    assert values(group_variants(occurrences_of(counts), min_count=1)) == [
        ("caloor", None, "caloor", 125, 2, None),
        ("coloor", "caloor", "caloor", 25, 2, 125),
        ("colour", "coloor", "caloor", 5, 3, 25),
        ("colourr", "colour", "caloor", 1, 1, 5),
        ("colouz", None, "colouz", 25, 1, None),
        ("galoor", None, "galoor", 624, 1, None),
    ]


def test_splits_skewed_anagram_keys_without_losing_pairs(table):
    words = ["prefix" + "".join(order) for order in permutations("abcdef")]
    words += ["prefixabcde", "prefixabcdez", "refixfedcba"]
    df = table([(word, 1) for word in words], "word string, n long")
    entries = spelling._split_skewed_keys(
        spelling._signature_entries(df, PartEnum()), 30
    )
    assert max(count for _, count in values(entries.groupBy("key").count())) <= 30
    expected = [
        sorted(pair) for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]
    actual = values(find_one_edit_pairs(df, group_words=30), "word", "other")
    assert sorted(map(sorted, actual)) == sorted(expected)


def test_extracts_whole_words_and_lowercases_only_ascii(docs_of):
    docs = add_conflicting_columns(
        docs_of([*EDGE_CASE_TEXTS, (None, "ÉCOLE×2 d'Été")]), "word"
    )
    assert values(extract_words(docs, 3)) == [
        (None, "École×"),
        (None, "Été"),
        (4, "one"),
        (5, "cödé"),
        (5, "stanbul"),
        (5, "Ünï"),
        (7, "y" * 70_000),
    ]


def test_handles_null_empty_and_long_words_and_conflicting_columns(occurrences_of):
    counts = {None: 9, "": 1, "a": 5, "y" * 5000: 5, "y" * 4999: 1, "z" * 70_000: 1}
    df = add_conflicting_columns(occurrences_of(counts), "n form root key length other")
    del counts[None]
    assert values(group_variants(df, 0, 1)) == find_reference_variants(counts, 0, 1, 5)


def test_handles_empty_input_and_rejects_invalid_settings(occurrences_of):
    assert group_variants(occurrences_of({})).isEmpty()
    with pytest.raises(ValueError, match="circle"):
        group_variants(occurrences_of({}), dominance=1)
    with pytest.raises(ValueError, match="pieces"):
        PartEnum(1, 2)


def test_normalize_spelling_matches_regex_replacement(docs_of):
    rng = random.Random(2)
    words = generate_words(200, "abcé")
    weights = [rng.choice([1, 1, 20]) for _ in words]
    texts = [
        ", ".join(rng.choices(words, weights, k=size)) for size in [30] * 40 + [50_000]
    ]
    counts = Counter(re.findall("[abcé]+", " ".join(texts)))
    roots = {
        word: root for word, _, root, *_ in find_reference_variants(counts, 3, 1, 5)
    }
    expected = [
        re.sub("[abcé]+", lambda match: roots.get(match[0], match[0]), text)
        for text in texts
    ]

    docs = docs_of(texts)
    actual = normalize_spelling(docs, group_variants(extract_words(docs), 3, 1))
    assert expected != texts and values(actual) == list(enumerate(expected))


def test_normalize_spelling_preserves_casing_edge_case_rows_and_other_columns(
    table, docs_of
):
    variants = table(
        [("colr", "colour"), ("colour", "colour")], "word string, root string"
    )
    before = "Colr, COLR2colr\ncolrs écolr"
    after = "Colour, COLOUR2colour\ncolrs écolr"
    docs, expected = (
        add_conflicting_columns(
            docs_of([*EDGE_CASE_TEXTS, *[(None, text)] * 2]),
            "row word root fixes text_hash",
        )
        for text in (before, after)
    )
    actual = normalize_spelling(docs, variants)
    assert actual.columns == docs.columns and values(actual) == values(expected)
    assert values(normalize_spelling(docs, variants.limit(0))) == values(docs)
    assert normalize_spelling(docs_of([]), variants).isEmpty()
