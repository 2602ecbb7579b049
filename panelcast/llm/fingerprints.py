"""Bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007).

A sketch is the ascending array of the ``k`` smallest shingle hashes of a text, which are a uniform
sample of its distinct shingles. A text with fewer than ``k`` shingles is held whole, and estimates
from such sketches are exact. Only making a sketch runs in Python; merging and estimating are
built-in array functions.

Sketches that are used together must have been made with the same ``k`` and width. The column
functions map a null sketch to null.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from panelcast.llm.text import SHINGLE_WORDS, shingle_sets, iter_text_batches

SKETCH_SIZE = 128

_MAX_HASH = 2**63 - 1


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """The sketch of a whole text, however long, as ``array<bigint>``.

    A-Z are lower-cased, and a text with fewer than ``width`` words is one shingle. A null or
    wordless text has the empty sketch. Equal texts have equal sketches in every run.
    """
    if k < 2 or width < 1:
        raise ValueError("k must be at least 2, and width must be positive")

    @F.arrow_udf("array<long>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        sketches = []
        for slab in iter_text_batches(texts):
            hashes, offsets = shingle_sets(slab, width)
            sizes = np.minimum(np.diff(offsets), k)
            smallest = hashes[concat_ranges(offsets[:-1], sizes)] >> np.uint64(1)
            sketches.append(
                list_array(smallest.view(np.int64), lengths_to_offsets(sizes))
            )
        return pa.concat_arrays(sketches)

    return bottom_k(text)


def merge(left: Column | str, right: Column | str, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of two shingle sets.

    Parts of a text that overlap by ``width - 1`` words merge into the sketch of the whole text.
    """
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches(
    rows: DataFrame, by: Sequence[str], column: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in ``column`` into one for each value of ``by``; null is a value.

    Each task keeps only its own ``k`` smallest hashes of a group before they are brought together,
    so a group may be of any size. Null sketches count as empty, and repeated rows change nothing.
    """
    hashes = rows.select(
        F.struct(*by).alias("key"), F.explode_outer(column).alias("hash")
    )
    place = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    return (
        hashes.distinct()
        .withColumn("place", place)
        .where(F.col("place") <= k)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
        .select("key.*", F.col("hashes").alias(column))
    )


def estimate_distinct_count(hashes: Column | str, k: int = SKETCH_SIZE) -> Column:
    """An unbiased estimate of the number of distinct shingles, within about ``1 / sqrt(k)``."""
    estimate = (k - 1) * float(_MAX_HASH) / F.array_max(hashes)
    return F.when(F.array_size(hashes) < k, F.array_size(hashes)).otherwise(estimate)


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """An estimate of the Jaccard similarity, from 0 to 1. Two empty sketches are alike: 1."""
    shared = F.array_size(F.array_intersect(left, right))
    return _safe_ratio(
        shared,
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - shared,
    )


def estimate_containment(
    part: Column | str, whole: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """An estimate of the share of the shingles of ``part`` that ``whole`` has too.

    An empty part is contained in anything: 1. The result is null if ``whole`` is so much larger
    that its sketch ends before that of ``part`` begins.
    """
    shared = F.array_size(F.array_intersect(part, whole))
    return F.when((F.array_size(part) == 0) & shared.isNotNull(), 1.0).otherwise(
        F.try_divide(shared, _count_comparable_hashes(part, whole, k))
    )


def to_hex(hashes: Column | str) -> Column:
    """A sketch as text, with 16 hexadecimal digits for each hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def _count_comparable_hashes(
    hashes: Column | str, other: Column | str, k: int
) -> Column:
    """How many of the hashes lie in the range over which the other sketch is complete."""
    end = F.coalesce(F.get(other, k - 1), F.lit(_MAX_HASH))
    return F.array_size(F.filter(hashes, lambda value: value <= end))


def _safe_ratio(part: Column, whole: Column) -> Column:
    return F.when(part.isNotNull(), F.coalesce(F.try_divide(part, whole), F.lit(1.0)))
