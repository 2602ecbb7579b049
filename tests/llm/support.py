"""Synthetic texts and reference implementations for testing the corpus operators."""

import random
import re
from os.path import commonprefix

from pyspark.sql import functions as F

# Synthetic inputs: null, empty, whitespace, control bytes, non-ASCII text and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\x00",
    "one",
    "Ünï\u00a0cödé İstanbul 中文字 🙂🙂 \u2003 x\u0085y",
    "12 34 !!",
    "y" * 70_000,
]


def generate_text(seed, num_words=60, alphabet="abcdefghijklmnopqrstuvwxyzé"):
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_random_words(text, num_edits, seed):
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def shingles_of(text, width=5):
    words = split_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def add_conflicting_columns(df, column_names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("clash") for name in column_names.split()})


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if left == right or len(longer) - len(shorter) > 1:
        return False
    prefix_len = len(commonprefix([left, right]))
    return longer[prefix_len + 1 :] == shorter[prefix_len + (len(left) == len(right)) :]


def find_reference_variants(word_counts, min_length, min_count, min_count_ratio):
    """Find spelling variants by brute-force pairwise comparison.

    Returns tuples of (word, canonical form, root, count, neighbour count, canonical form's count).
    """
    vocab = {
        word: n
        for word, n in word_counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in vocab if is_one_edit_apart(word, other)]
        for word in vocab
    }
    best_match = {
        word: min(neighbours[word], key=lambda w: (-vocab[w], w), default=word)
        for word in vocab
    }
    canonical = {
        word: best_match[word]
        for word in vocab
        if vocab[best_match[word]] >= min_count_ratio * vocab[word]
    }

    def find_root(word):
        return find_root(canonical[word]) if word in canonical else word

    return [
        (
            word,
            canonical.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            vocab.get(canonical.get(word)),
        )
        for word, n in sorted(vocab.items())
    ]
