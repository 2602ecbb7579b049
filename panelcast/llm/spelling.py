"""Group spelling variants using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Each word is encoded as a binary vector with one dimension per "n-th occurrence of this letter". An
insertion or deletion changes one dimension and a substitution changes two, so words at edit
distance 1 are within Hamming distance 2. Such vectors always share a signature. Words are joined on
their signatures, and the edit distance of each candidate pair is then verified.

Anagrams share all their signatures, so join keys can be arbitrarily skewed. Skewed keys are split
by edit position, since two matching words have the same prefix before the edit and suffix after it.
"""

import re
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from panelcast.llm.scratch import materialize, summary
from panelcast.llm.text import lower_ascii, mix64, text_bytes

# ASCII and Latin-1 letters, for use inside a regex character class.
LETTERS = r"A-Za-zÀ-ÿ"
GROUP_WORDS = 128

_HAMMING_DISTANCE = 2
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme that hashes dimensions into ``partitions``, each split into ``pieces``.

    For two vectors within Hamming distance 2, some partition differs in at most ``2 // partitions``
    pieces. A signature hashes a partition with that many pieces omitted, and every such combination
    is enumerated. More pieces mean more signatures and fewer false positives; neither setting
    affects the results.
    """

    partitions: int = 1
    pieces: int = 6

    def __post_init__(self):
        if self.partitions < 1 or self.pieces <= _HAMMING_DISTANCE // self.partitions:
            raise ValueError("A partition needs more pieces than may differ")

    def signatures(self, words: pa.Array) -> np.ndarray:
        """Return one row of 64-bit signatures per word. ``words`` must not contain nulls."""
        text = text_bytes(words)[0].tobytes().decode()
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        rows = offsets_to_row_indices(
            lengths_to_offsets(pc.utf8_length(words).to_numpy())
        )
        letters = letters[np.lexsort((letters, rows))]
        runs = run_offsets(rows, letters)
        occurrence = np.arange(len(letters)) - runs[offsets_to_row_indices(runs)] + 1
        dimensions = mix64((occurrence << _CODE_POINT_BITS | letters).astype(np.uint64))

        piece_hashes = np.zeros((len(words), self.partitions * self.pieces), np.uint64)
        np.add.at(
            piece_hashes,
            (rows, dimensions % np.uint64(piece_hashes.shape[1])),
            dimensions,
        )
        pieces = np.arange(piece_hashes.shape[1]).reshape(self.partitions, self.pieces)
        subset_size = self.pieces - _HAMMING_DISTANCE // self.partitions
        subsets = [
            subset
            for partition in pieces
            for subset in combinations(partition, subset_size)
        ]
        return piece_hashes[:, subsets].sum(axis=2) + np.arange(
            len(subsets), dtype=np.uint64
        )


def extract_words(
    docs: DataFrame,
    min_length: int = 1,
    letters: str = LETTERS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A-Z are lowercased. Texts are read in full, and null or empty texts produce no rows. Rows
    with null or duplicate ids are processed normally, and other columns are ignored.
    """
    pattern = F.lit(f"[{letters}]{{{min_length},}}+")
    tokens = F.explode(F.regexp_extract_all(docs[text_column], pattern, 0))
    words = docs.select(docs[id_column].alias("doc_id"), tokens.alias("word"))
    return words.withColumn("word", lower_ascii("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    *,
    word_column: str = "word",
    scheme: PartEnum = PartEnum(),
    group_words: int = GROUP_WORDS,
) -> DataFrame:
    """Map each spelling variant to its more frequent form.

    Only words with at least ``min_length`` code points and ``min_count`` rows are considered.
    Returns each ``word``, its count ``n`` and ``n_near``, the number of neighbors at edit distance
    1. ``form`` is the most frequent neighbor, provided its count ``form_n`` is at least
    ``dominance`` times ``n``. ``root`` is the canonical spelling reached by following ``form``
    transitively, or the word itself if it has no form.

    Ties are broken by code-point order. Nulls are ignored, duplicate rows are all counted, and
    there is no maximum word length. Other columns are ignored, and empty input produces no rows.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle")
    word_counts = materialize(
        occurrences.select(occurrences[word_column].alias("word"))
        .groupBy("word")
        .agg(F.count_if(F.length("word") >= min_length).alias("n"))
        .where(F.col("n") >= max(min_count, 1))
    )
    symmetric_pairs = F.inline(
        F.array(
            F.struct("word", F.col("other"), F.col("other_n")),
            F.struct(
                F.col("other").alias("word"),
                F.col("word").alias("other"),
                F.col("n").alias("other_n"),
            ),
        )
    )
    neighbor_stats = (
        find_one_edit_pairs(word_counts, scheme, group_words)
        .select(symmetric_pairs)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.max("other_n").alias("other_n"),
            F.min_by("other", F.struct(-F.col("other_n"), "other")).alias("other"),
        )
    )
    is_variant = F.col("other_n") >= dominance * F.col("n")
    form = F.when(is_variant, F.col("other"))
    return _resolve_roots(
        word_counts.join(neighbor_stats.hint("merge"), "word", "left").select(
            "word",
            form.alias("form"),
            F.coalesce(form, "word").alias("root"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(is_variant, F.col("other_n")).alias("form_n"),
        )
    )


def normalize_spelling(
    docs: DataFrame,
    variants: DataFrame,
    letters: str = LETTERS,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Replace each spelling variant in the documents with its ``root``.

    ``variants`` is the output of ``group_variants``. Uppercase and capitalized words keep their
    casing, and all other characters are unchanged. All rows and columns are preserved, including
    duplicate rows. Texts may be of any length, and null or empty texts are returned as is.

    Variants are joined rather than collected, so each text receives only the ones it contains.
    """
    roots = materialize(variants.select("word", "root").where("word <> root"))
    min_length = roots.agg(F.min(F.length("word"))).first()[0]
    if min_length is None:
        return docs
    word_regex = re.compile(f"[{letters}]{{{max(min_length, 1)},}}+")

    @F.arrow_udf("string")
    def apply_fixes(texts: pa.Array, fixes: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), fixes.to_pylist())
        return pa.array(
            [
                _replace_variants(text, text_fixes, word_regex)
                for text, text_fixes in pairs
            ],
            texts.type,
        )

    rows = docs.select(
        F.xxhash64(docs[text_column]).alias("text_hash"), F.struct("*").alias("row")
    )
    text = F.col("row")[text_column]
    tokens = F.explode(
        F.array_distinct(F.regexp_extract_all(text, F.lit(word_regex.pattern), 0))
    )
    words = rows.select("text_hash", tokens.alias("word")).withColumn(
        "word", lower_ascii("word")
    )
    fixes_agg = F.collect_set(F.struct("word", "root")).alias("fixes")
    fixes = materialize(words.join(roots, "word").groupBy("text_hash").agg(fixes_agg))
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns[text_column] = apply_fixes(text, "fixes")
    return rows.join(fixes, "text_hash", "left").select(
        *(c.alias(n) for n, c in columns.items())
    )


def find_one_edit_pairs(
    words: DataFrame, scheme: PartEnum = PartEnum(), group_words: int = GROUP_WORDS
) -> DataFrame:
    """Return each unordered pair of words at edit distance 1, with their counts.

    ``words`` has columns ``word`` and ``n``; the result adds ``other`` and ``other_n``. No join key
    has more than ``group_words`` words, unless they are all within one edit of each other.
    """
    entries = _split_skewed_keys(_signature_entries(words, scheme), group_words)
    longer = entries.where(F.length("word") == F.col("length")).select(
        "key", "word", "n"
    )
    others = entries.select(
        "key", F.col("word").alias("other"), F.col("n").alias("other_n")
    )
    is_ordered = (F.length("other") < F.length("word")) | (
        (F.length("other") == F.length("word")) & (F.col("other") < F.col("word"))
    )
    return (
        longer.join(others.hint("merge"), "key")
        .where(is_ordered & (F.levenshtein("word", "other", 1) == 1))
        .drop("key")
        .distinct()
    )


def _replace_variants(
    text: str | None, fixes: list[dict] | None, word_regex: re.Pattern
) -> str | None:
    """Apply ``fixes`` to one text. Case conversion is done on bytes, so it only affects A-Z."""
    if not fixes:
        return text
    roots = {fix["word"].encode(): fix["root"].encode() for fix in fixes}

    def replace_match(match: re.Match) -> str:
        word = match[0].encode()
        if (root := roots.get(word.lower())) is None:
            return match[0]
        if word.isupper():
            return root.upper().decode()
        return (root.capitalize() if word[:1].isupper() else root).decode()

    return word_regex.sub(replace_match, text)


def _signature_entries(words: DataFrame, scheme: PartEnum) -> DataFrame:
    """Key each word by every signature and both possible lengths of the longer word in a pair.

    ``first`` and ``last`` are the inclusive bounds of the edit position in the longer word.
    """

    @F.arrow_udf("array<long>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = scheme.signatures(texts).view(np.int64)
        return list_array(
            signatures.ravel(), np.arange(len(texts) + 1) * signatures.shape[1]
        )

    word_length = F.length("word")
    return (
        materialize(
            words.select("word", "n", compute_signatures("word").alias("signatures"))
        )
        .withColumn("length", F.explode(F.array(word_length, word_length + 1)))
        .withColumn("signature", F.explode("signatures"))
        .select(
            F.xxhash64("signature", "length").alias("key"),
            "word",
            "n",
            "length",
            F.lit(0).alias("first"),
            (F.col("length") - 1).alias("last"),
        )
    )


def _split_skewed_keys(entries: DataFrame, group_words: int) -> DataFrame:
    """Drop single-word join keys, and split skewed keys until none can be split further."""
    needs_split = (F.col("words") > group_words) & (F.col("first") < F.col("last"))
    results = []
    while True:
        key_counts = summary(entries, ["key"], F.count("*").alias("words")).where(
            "words > 1"
        )
        with_counts = materialize(entries.join(key_counts.hint("merge"), "key"))
        results.append(with_counts.where(~needs_split))
        if (skewed := with_counts.where(needs_split)).isEmpty():
            return reduce(DataFrame.union, results)
        entries = _bisect_edit_range(skewed)


def _bisect_edit_range(entries: DataFrame) -> DataFrame:
    """Halve the edit position range, and hash the prefix and suffix around each half into the key."""
    middle = F.shiftright(F.col("first") + F.col("last"), 1)
    halves = F.array(
        F.struct("first", middle.alias("last")),
        F.struct((middle + 1).alias("first"), "last"),
    )
    prefix = F.left("word", "first")
    suffix = F.right("word", F.col("length") - F.col("last") - 1)
    return entries.select("key", "word", "n", "length", F.inline(halves)).withColumn(
        "key", F.xxhash64("key", "first", prefix, suffix)
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Chains are short, as counts grow geometrically along them."""
    while True:
        words = materialize(words)
        next_roots = words.where(F.col("form").isNotNull()).select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        joined = words.join(next_roots.hint("merge"), "root", "left")
        if joined.where(F.col("further").isNotNull()).isEmpty():
            return words
        words = joined.withColumn("root", F.coalesce("further", "root")).select(
            *words.columns
        )
