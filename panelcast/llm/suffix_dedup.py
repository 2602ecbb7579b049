"""Exact substring deduplication using suffix arrays and longest previous factors.

The corpus suffix array is built in independent partitions. Suffixes are partitioned by *anchor*
(minimizer): the minimum hash of the short substrings in their first ``min_bytes`` bytes. Suffixes
with a common prefix of that length have the same anchor, so no relevant match crosses partitions.

1. Split texts into *pieces*: runs of suffixes with the same anchor, plus the bytes they need.
2. Count anchors. A piece with a unique anchor cannot contain a repeat and is not shuffled.
3. Shuffle the other pieces to their partitions, indexing only the first of any identical pieces.
4. Sort the suffixes in each partition and compute their longest previous factors.
5. Send factors of ``min_bytes`` back to their documents and remove the bytes they cover.

Hashes are used only for partitioning. Matches are found by comparing bytes, so results are exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    iter_batch_slices,
)
from panelcast.llm.blocks import (
    BLOCK_BYTES,
    MAX_COUNT,
    PAYLOAD_DDL,
    Blocks,
    deserialize_payloads,
)
from panelcast.llm.previous_factors import longest_previous_factors
from panelcast.llm.text import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    uint64_windows,
    hash_spans,
    mix64,
    text_bytes,
)

_RESULT_SCHEMA = (
    "text string, kept binary, removed array<struct<start: bigint, length: bigint>>"
)
_ANCHOR_BATCH_SIZE = 1 << 16
_SORT_BATCH_SIZE = 1 << 13
_SHUFFLE_BATCH_SIZE = 1 << 24


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    crowd: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same
    document. Substrings may overlap, never span documents, and are matched against the original
    input, so the first occurrence is always kept.

    Returns ``docs`` with the text replaced by what remains, minus any partially removed characters.
    Two columns are added, overwriting any of the same name: ``kept``, the exact remaining bytes,
    and ``removed``, the maximal removed spans as byte ``start`` and ``length`` in the input.

    A null text stays null, with empty ``kept``. Texts shorter than ``min_bytes`` are unchanged.
    Rows with a null id cannot be ordered and are dropped. Rows with equal ids are ordered by text,
    so duplicate rows are deduplicated like any other repeat. Empty input produces an empty result.

    ``block_bytes`` and ``crowd`` do not affect the result. ``block_bytes`` is the amount of text
    per task. ``crowd`` is the skew threshold: an anchor with roughly that many distinct pieces or
    more, such as one in a very common line, has its suffixes distributed individually across all
    partitions.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    other_columns = docs.drop(text_column, "kept", "removed").columns
    rows = docs.where(docs[id_column].isNotNull()).select(
        docs[id_column].cast("long").alias("doc_id"),
        docs[text_column].alias("text"),
        F.struct(*(docs[f"`{name}`"] for name in other_columns)).alias("others"),
    )
    blocks = Blocks.for_texts(rows, block_bytes)
    grouped_docs = blocks.deal(rows)

    def extract_anchors(block):
        _, _, anchors, content_hashes = _split_into_pieces(
            *text_bytes(_sort_block(block)["text"]), min_bytes
        )
        # One in ``crowd`` content hashes saturates the count, so skew is almost certainly detected.
        return anchors, np.where(content_hashes % np.uint64(crowd), 1, MAX_COUNT)

    def send_pieces(key, block, anchor_counts):
        return _emit_shared_pieces(
            blocks, key[0].as_py(), _sort_block(block), anchor_counts, min_bytes
        )

    def find_repeats(key, parcels):
        repeats = _find_repeated_spans(deserialize_payloads(parcels), min_bytes)
        return blocks.send(
            repeats.drop("owner"), repeats["owner"].to_numpy(), key[0].as_py()
        )

    anchor_counts = blocks.count_hashes(grouped_docs, extract_anchors)
    partitions = blocks.receive(
        grouped_docs.cogroup(anchor_counts).applyInArrow(send_pieces, PAYLOAD_DDL)
    )
    repeats = blocks.receive(partitions.applyInArrow(find_repeats, PAYLOAD_DDL))
    schema = StructType([*StructType.fromDDL(_RESULT_SCHEMA), rows.schema["others"]])
    cleaned = grouped_docs.cogroup(repeats).applyInArrow(_drop_spans, schema)
    columns = {name: F.col("others")[name] for name in other_columns} | {
        text_column: F.col("text")
    }
    ordered_columns = [
        columns[name].alias(name) for name in docs.columns if name in columns
    ]
    return cleaned.select(*ordered_columns, "kept", "removed")


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically so that byte offsets are consistent across passes."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> list[np.ndarray]:
    """Return the start offset, suffix count, anchor and content hash of every piece."""
    suffix_stops = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    bounds = np.column_stack([offsets[:-1], suffix_stops]).ravel()
    results = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2]
    for base in range(0, len(data) - min_bytes + 1, _ANCHOR_BATCH_SIZE):
        seeds, window_size = _seed_hashes(
            data[base : base + _ANCHOR_BATCH_SIZE + min_bytes - 1], min_bytes
        )
        minimizers = _sliding_minimum(seeds, window_size)
        is_split = np.ones(len(minimizers) + 1, bool)
        is_split[1:-1] = minimizers[1:] != minimizers[:-1]
        low, high = np.searchsorted(bounds, [base, base + len(minimizers)])
        is_split[bounds[low:high] - base] = True
        # Periodic text repeats without changing its anchor. Splitting it ensures that the anchor
        # is counted more than once, and keeps its pieces short.
        ties = (
            np.flatnonzero((seeds[: len(minimizers)] == minimizers) & ~is_split[1:]) + 1
        )
        first_ties = run_offsets(
            ties // window_size, np.searchsorted(np.flatnonzero(is_split), ties)
        )[:-1]
        is_split[ties[first_ties]] = True

        splits = np.flatnonzero(is_split)
        in_bounds = np.searchsorted(bounds, base + splits[:-1], "right") % 2 == 1
        starts = splits[:-1][in_bounds]
        counts = np.diff(splits)[in_bounds]
        sums = np.cumsum(seeds)
        content_hashes = (
            sums[starts + counts + window_size - 2] - sums[starts] + seeds[starts]
        )
        results.append(
            (base + starts, counts, mix64(minimizers[starts]), mix64(content_hashes))
        )
    return [np.concatenate(column) for column in zip(*results)]


def _seed_hashes(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, int]:
    """Hash every substring of about ``min_bytes / 3`` bytes.

    Returns the hashes and the number of such substrings in a window of ``min_bytes`` bytes.
    """
    width = min(8, min_bytes)
    hashes = mix64(
        (uint64_windows(data)[: len(data) - width + 1] & LOW_BYTE_MASKS[width])
        + GOLDEN_RATIO_64
    )
    while 6 * width <= min_bytes:
        hashes = hashes[:-width] * (GOLDEN_RATIO_64 + np.uint64(width)) + hashes[width:]
        width *= 2
    return hashes, min_bytes - width + 1


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _emit_shared_pieces(
    blocks: Blocks,
    block_id: int,
    block: pa.Table,
    anchor_counts: pa.Table,
    min_bytes: int,
) -> pa.Table:
    """Build shuffle payloads for the block's pieces whose anchors occur more than once."""
    data, offsets = text_bytes(block["text"])
    starts, counts, anchors, _ = _split_into_pieces(data, offsets, min_bytes)
    totals = blocks.totals_of(anchors, anchor_counts)
    text = data.tobytes()
    ids = block["doc_id"].to_numpy()

    def build_pieces(starts, counts, partition_keys):
        ends = starts + counts + min_bytes - 1
        bodies = [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        columns = {
            "route": partition_keys,
            "doc_id": ids[np.searchsorted(offsets, starts, "right") - 1],
            "owner": np.full(len(starts), block_id, np.int32),
            "start": starts,
            "suffixes": counts,
            "body": pa.array(bodies, pa.large_binary()),
        }
        return _nullify_duplicate_pieces(pa.table(columns))

    def send(pieces):
        # Known duplicates only need to get back to their documents, so route them to this block
        # to avoid loading other partitions.
        is_duplicate = pieces["body"].is_null().to_numpy()
        destinations = np.where(
            is_duplicate, block_id, blocks.home_of(pieces["route"].to_numpy())
        )
        return blocks.send(pieces, destinations, block_id)

    payloads = [send(build_pieces(starts[:0], counts[:0], anchors[:0]))]
    shared = np.flatnonzero(totals > 1)
    for batch_slice in iter_batch_slices(
        lengths_to_offsets(counts[shared] + min_bytes), _SHUFFLE_BATCH_SIZE
    ):
        indices = shared[batch_slice]
        pieces = build_pieces(starts[indices], counts[indices], anchors[indices])
        is_skewed = (totals[indices] == MAX_COUNT) & pieces[
            "body"
        ].is_valid().to_numpy()
        payloads.append(send(pieces.filter(~is_skewed)))
        skewed = indices[is_skewed]
        for chunk in iter_batch_slices(
            lengths_to_offsets(counts[skewed] * min_bytes), _SHUFFLE_BATCH_SIZE // 4
        ):
            suffix_starts = concat_ranges(starts[skewed[chunk]], counts[skewed[chunk]])
            partition_keys = hash_spans(data, suffix_starts, suffix_starts + min_bytes)
            payloads.append(
                send(
                    build_pieces(
                        suffix_starts, np.ones_like(suffix_starts), partition_keys
                    )
                )
            )
    return pa.concat_tables(payloads)


def _nullify_duplicate_pieces(pieces: pa.Table) -> pa.Table:
    """Set ``body`` to null where it duplicates an earlier piece. Input must be in corpus order."""
    bodies = pieces["body"].combine_chunks()
    codes = bodies.dictionary_encode().indices.fill_null(-1).to_numpy()
    is_duplicate = np.ones(len(codes), bool)
    is_duplicate[np.unique(codes, return_index=True)[1]] = False
    masked_bodies = bodies.take(pa.array(np.arange(len(codes)), mask=is_duplicate))
    return pieces.drop("body").append_column("body", masked_bodies)


def _find_repeated_spans(pieces: pa.Table, min_bytes: int) -> pa.Table:
    """Return the repeated byte spans in one suffix array partition, with their source blocks."""
    pieces = pieces.combine_chunks()
    partition_keys = pieces["route"].to_numpy()
    order = np.lexsort(
        (pieces["start"].to_numpy(), pieces["doc_id"].to_numpy(), partition_keys)
    )
    groups = run_offsets(partition_keys[order])
    suffix_offsets = lengths_to_offsets(pieces["suffixes"].to_numpy()[order])[groups]
    results = []
    for batch_slice in iter_batch_slices(suffix_offsets, _SORT_BATCH_SIZE):
        batch = _nullify_duplicate_pieces(
            pieces.take(order[groups[batch_slice.start] : groups[batch_slice.stop]])
        )
        counts = batch["suffixes"].to_numpy()
        is_first = batch["body"].is_valid().to_numpy()
        factors = np.full(counts.sum(), min_bytes)
        if is_first.any():
            data, offsets = text_bytes(batch["body"])
            suffixes = concat_ranges(offsets[:-1][is_first], counts[is_first])
            factors[np.repeat(is_first, counts)] = longest_previous_factors(
                data, suffixes, min_bytes
            )
        is_repeated = factors >= min_bytes
        rows = offsets_to_row_indices(lengths_to_offsets(counts))[is_repeated]
        starts = concat_ranges(batch["start"].to_numpy(), counts)[is_repeated]
        runs = run_offsets(rows, starts - np.arange(len(starts)))
        block_ids = batch["owner"].to_numpy()[rows[runs[:-1]]]
        results.append((block_ids, starts[runs[:-1]], np.diff(runs) + min_bytes - 1))
    return pa.table(
        [np.concatenate(c) for c in zip(*results)], names=["owner", "start", "length"]
    )


def _drop_spans(block, parcels):
    block = _sort_block(block)
    data, offsets = text_bytes(block["text"])
    starts, ends = _merge_spans(parcels, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    lengths = ends - starts
    relative_starts = starts - np.repeat(offsets[:-1], np.diff(span_offsets))
    removed = pa.StructArray.from_arrays(
        [relative_starts, lengths], ["start", "length"]
    )

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    kept_bytes = binary_array(
        data[keep_mask], offsets - lengths_to_offsets(lengths)[span_offsets]
    )
    texts = [body.decode(errors="ignore") for body in kept_bytes.to_pylist()]
    columns = {
        "text": pa.array(texts, pa.string(), mask=block["text"].is_null().to_numpy()),
        "kept": kept_bytes.cast(pa.binary()),
        "removed": list_array(removed, span_offsets),
        "others": block["others"].combine_chunks(),
    }
    return pa.table(columns)


def _merge_spans(
    parcels: pa.Table, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each document."""
    if not parcels.num_rows:
        return offsets[:0], offsets[:0]
    spans = deserialize_payloads(parcels).sort_by("start")
    starts = spans["start"].to_numpy()
    max_ends = np.maximum.accumulate(starts + spans["length"].to_numpy())
    group_ids = np.cumsum(np.append(False, starts[1:] > max_ends[:-1]))
    runs = run_offsets(group_ids, np.searchsorted(offsets, starts, "right"))
    return starts[runs[:-1]], max_ends[runs[1:] - 1]
