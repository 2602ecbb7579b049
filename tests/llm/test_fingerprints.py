import pytest
from pyspark.sql import functions as F

from panelcast.llm import fingerprints as fp
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    shingles_of,
    add_conflicting_columns,
)
from tests.support import values


def estimate_set_metrics(table, pairs, k=fp.SKETCH_SIZE):
    pairs_df = table(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    sketches_df = pairs_df.select(
        "n", fp.sketch("a", k).alias("a"), fp.sketch("b", k).alias("b")
    )
    estimates = [
        fp.estimate_jaccard("a", "b", k),
        fp.estimate_containment("a", "b", k),
        fp.estimate_distinct_count("a", k),
    ]
    return [
        tuple(row[1:])
        for row in sketches_df.select("n", *estimates).orderBy("n").collect()
    ]


def compute_exact_set_metrics(left, right):
    left = shingles_of(left)
    right = shingles_of(right)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def test_estimates_are_exact_for_short_texts(table):
    pairs = [
        (generate_text(n, 50), replace_random_words(generate_text(n, 70), n, 0))
        for n in range(8)
    ]
    assert estimate_set_metrics(table, pairs) == [
        compute_exact_set_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_long_texts(table):
    pairs = [
        (
            generate_text(n, 4000),
            replace_random_words(generate_text(n, 4000 + 1500 * n), 100 * n, 0),
        )
        for n in range(6)
    ]
    for actual, pair in zip(estimate_set_metrics(table, pairs, k=1024), pairs):
        assert actual[:2] == pytest.approx(
            compute_exact_set_metrics(*pair)[:2], abs=0.06
        )
        assert actual[2] == pytest.approx(compute_exact_set_metrics(*pair)[2], rel=0.1)


def test_estimates_handle_edge_case_texts(table):
    identical_metrics = estimate_set_metrics(
        table, [(text, text) for text in EDGE_CASE_TEXTS]
    )
    assert identical_metrics == [
        (1.0, 1.0, len(shingles_of(text))) for text in EDGE_CASE_TEXTS
    ]
    mixed_metrics = estimate_set_metrics(
        table,
        [(None, ""), ("", "word"), ("word", None), ("word", generate_text(0, 90_000))],
    )
    assert mixed_metrics == [(1, 1, 0), (0, 1, 0), (0, 0, 1), (0, None, 1)]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(table):
    words = generate_text(0, 900).split()
    chunks = [" ".join(words[start : start + 304]) for start in (0, 300, 600)]
    df = table(
        [(" ".join(words), *chunks)], "whole string, a string, b string, c string"
    )
    full_sketch, a, b, c = map(fp.sketch, df.columns)
    expected, merged, hex_string = df.select(
        full_sketch, fp.merge(fp.merge(a, b), c), fp.to_hex(full_sketch)
    ).first()
    assert merged == expected and hex_string == "".join(
        f"{value:016X}" for value in expected
    )

    rows = [(None, chunk) for chunk in [*chunks, *chunks, None]] + [("blank", "")]
    sketches_df = table(rows, "hash string, text string").withColumn(
        "key", fp.sketch("text")
    )
    merged_df = fp.merge_sketches(
        add_conflicting_columns(sketches_df, "place hashes"), ["hash"], "key"
    )
    assert values(merged_df) == [(None, expected), ("blank", [])]


def test_handles_null_sketches_and_empty_input(table, docs_of):
    df = table([(None, [1])], "a array<long>, b array<long>")
    columns = [
        fp.estimate_jaccard("a", "b"),
        fp.estimate_containment("b", "a"),
        fp.merge("a", "b"),
    ]
    assert (
        df.select(*columns, fp.estimate_distinct_count(F.col("a"))).first()
        == (None,) * 4
    )
    assert docs_of([]).select(fp.sketch("text")).collect() == []
