import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.previous_factors import longest_previous_factors
from panelcast.llm.queries import repeated_passages
from panelcast.llm.suffix_dedup import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support import values


def brute_force_deduplicate(texts, width):
    """Return each text's retained bytes and removed spans by tracking all `width`-byte windows."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [
            (match.start(), len(match[0]))
            for match in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
                spans,
            )
        )
    return results


def collect_dedup_results(deduplicated):
    rows = deduplicated.orderBy("doc_id").collect()
    return [(bytes(row.kept), [*map(tuple, row.removed)]) for row in rows]


@settings(max_examples=150)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=12, max_size=90), st.integers(1, 12)
)
def test_longest_previous_factors_match_brute_force(data, depth):
    starts = random.Random(0).sample(
        range(len(data) - depth + 1), len(data) - depth + 1
    )
    prefixes = [bytes(data[start : start + depth]) for start in starts]
    expected = [
        max(
            (
                len(os.path.commonprefix([prefix, previous]))
                for previous in prefixes[:n]
            ),
            default=0,
        )
        for n, prefix in enumerate(prefixes)
    ]
    actual = longest_previous_factors(np.array(data, np.uint8), np.array(starts), depth)
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    "layout", [{}, {"block_bytes": 40_000}, {"block_bytes": 90_000, "crowd": 3}]
)
def test_injected_and_edge_case_repeats_match_brute_force(docs_of, layout):
    passage = generate_text("passage", 70)
    line = generate_text("line", 9)
    texts = [*EDGE_CASE_TEXTS, "ab" * 60, "abc" * 900, "z" * 100, "z" * 99, "q" * 101]
    texts += [
        f"{generate_text(n, 20)} {passage[: 90 + n]}#{generate_text(-n, 20)}"
        for n in range(1, 30)
    ]
    texts += [f"{line}\n{generate_text(n % 40, 30)}" for n in range(100, 160)]
    texts += [
        passage,
        passage,
        replace_random_words(passage, 2, 0),
        passage[:60],
        passage[60:160],
        passage * 3,
    ]
    texts += [generate_text("long", 15_000) + passage, generate_text("long", 15_000)]
    assert collect_dedup_results(
        remove_repeats(docs_of(texts), **layout)
    ) == brute_force_deduplicate(texts, 100)


@pytest.mark.parametrize("width", [1, 7, 12, 50])
def test_custom_widths_match_brute_force_on_two_letter_alphabet(docs_of, width):
    rng = random.Random(width)
    texts = [
        "".join(rng.choices("aé", [width, 2], k=rng.randint(0, 400))) for _ in range(40)
    ]
    deduplicated = remove_repeats(docs_of(texts), width, block_bytes=4000, crowd=20)
    assert collect_dedup_results(deduplicated) == brute_force_deduplicate(texts, width)


def test_partial_utf8_character_is_dropped_from_text_but_kept_in_bytes(docs_of):
    prefix = generate_text(3, 40, "abcdef")
    row = (
        remove_repeats(docs_of([f"{prefix}é", f"{prefix}è!"]))
        .where("doc_id = 1")
        .first()
    )
    assert (row.text, bytes(row.kept)) == ("!", b"\xa8!")


def test_handles_edge_case_ids_and_conflicting_columns(docs_of):
    text = generate_text(1)
    docs = docs_of(
        [(5, text), (5, text), (None, "no id"), (-(2**63), None), (2**63 - 1, text)]
    )
    deduplicated = remove_repeats(
        add_conflicting_columns(docs, "block others kept removed start a.b")
    )
    assert deduplicated.columns == [
        "doc_id",
        "text",
        "block",
        "others",
        "start",
        "a.b",
        "kept",
        "removed",
    ]
    assert values(deduplicated, "doc_id", "text", "block") == [
        (-(2**63), None, "clash"),
        (5, "", "clash"),
        (5, text, "clash"),
        (2**63 - 1, "", "clash"),
    ]


def test_handles_empty_input_and_null_or_empty_text(docs_of):
    assert remove_repeats(docs_of([])).isEmpty()
    assert collect_dedup_results(remove_repeats(docs_of([None, ""]))) == [
        (b"", []),
        (b"", []),
    ]


def test_query_matches_brute_force(spark, small_dir, small_documents):
    expected = []
    results = brute_force_deduplicate([doc["text"] for doc in small_documents], 100)
    for doc, (retained_bytes, removed_spans) in zip(small_documents, results):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                size,
                size - len(retained_bytes),
                len(removed_spans),
                digest,
            )
        )
    assert values(repeated_passages(spark, small_dir)) == expected
