"""Partition a corpus into blocks of bounded size and count hashes across them.

Deduplication emits a record for every shingle, or for every few bytes of text. As Spark rows, these
would be several times the size of the corpus. Instead, all records sent from one block to another
are shuffled as a single row with a compressed Parquet *payload* (the ``parcel`` column).
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from panelcast.llm.arrays import run_offsets

BLOCK_BYTES = 12 << 20
MAX_COUNT = 2**31 - 1
PAYLOAD_DDL = "block int, parcel binary"

_PAYLOAD_SCHEMA = pa.schema([("block", pa.int32()), ("parcel", pa.binary())])
_ROW_BYTES = 64
_MIN_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class Blocks:
    """A partitioning into ``count`` blocks, each processed by a single task.

    If there are more than ``max_tasks`` blocks, tasks process several sequentially. A block emits at
    most ``fan_out`` payloads. With more blocks than that, payloads are routed through additional
    shuffles so that they stay large as the corpus grows.
    """

    count: int
    fan_out: int = 512
    max_tasks: int = 1 << 16

    @classmethod
    def for_texts(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Create enough blocks to hold ``text`` at ``block_bytes`` each and to use all cores."""
        row_bytes = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
        )
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
        cores = docs.sparkSession.sparkContext.defaultParallelism
        return cls(
            max(
                ceil(total_bytes / block_bytes),
                min(cores, ceil(total_bytes / _MIN_BLOCK_BYTES)),
            )
        )

    def deal(self, docs: DataFrame) -> GroupedData:
        """Hash-partition documents by ``doc_id`` to spread sources and duplicates across blocks."""
        block_id = F.pmod(F.xxhash64("doc_id"), F.lit(self.count)).cast("int")
        return self._grouped(docs.withColumn("block", block_id))

    def send(
        self, records: pa.Table, destinations: np.ndarray, sender: int
    ) -> pa.Table:
        """Serialize records into payloads for their destination blocks. Runs on executors."""
        return _serialize_payloads(
            records.append_column("to", pa.array(destinations, pa.int32())),
            sender,
            self._stride,
        )

    def receive(self, payloads: DataFrame) -> GroupedData:
        """Shuffle payloads and group them by destination block."""
        stride = self._stride
        while stride > 1:
            stride //= self.fan_out
            payloads = self._grouped(payloads).applyInArrow(
                _make_payload_router(stride), PAYLOAD_DDL
            )
        return self._grouped(payloads)

    def home_of(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition 64-bit hashes, returning block IDs that are monotonic in the hash."""
        return ((hashes >> np.uint64(40)).astype(np.int64) * self.count) >> 24

    def count_hashes(
        self,
        grouped_docs: GroupedData,
        hash_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]],
    ) -> GroupedData:
        """Count hashes across the corpus and send each block the global totals for its hashes.

        ``hash_fn`` returns a block's hashes and their weights (``None`` for unit weights). Counts are
        pre-aggregated before the shuffle to avoid hot keys. Read the result with ``totals_of``.
        """

        def compute_partial_counts(key, block):
            hashes, weights = hash_fn(block)
            if weights is None:
                prefixes, counts = np.unique(self._tags(hashes), return_counts=True)
            else:
                prefixes, inverse = np.unique(self._tags(hashes), return_inverse=True)
                counts = np.minimum(np.bincount(inverse, weights), MAX_COUNT)
            sender = key[0].as_py()
            senders = np.full(len(prefixes), sender, np.int32)
            records = pa.table(
                {"tag": prefixes, "count": counts.astype(np.int32), "sender": senders}
            )
            destinations = self.home_of(
                prefixes.astype(np.uint64) << self._dropped_bits
            )
            return self.send(records, destinations, sender)

        def merge_counts(key, payloads):
            records = deserialize_payloads(payloads)
            order = np.argsort(records["tag"].to_numpy(), kind="stable")
            prefixes = records["tag"].to_numpy()[order]
            offsets = run_offsets(prefixes)
            sums = np.add.reduceat(
                records["count"].to_numpy()[order], offsets[:-1], dtype=np.int64
            )
            totals = np.repeat(
                np.minimum(sums, MAX_COUNT).astype(np.int32), np.diff(offsets)
            )
            is_repeated = totals > 1
            global_counts = pa.table(
                {"tag": prefixes[is_repeated], "total": totals[is_repeated]}
            )
            return self.send(
                global_counts,
                records["sender"].to_numpy()[order[is_repeated]],
                key[0].as_py(),
            )

        partial_counts = self.receive(
            grouped_docs.applyInArrow(compute_partial_counts, PAYLOAD_DDL)
        )
        return self.receive(partial_counts.applyInArrow(merge_counts, PAYLOAD_DDL))

    def totals_of(self, hashes: np.ndarray, count_payloads: pa.Table) -> np.ndarray:
        """Look up global totals for hashes this block passed to ``count_hashes``. Runs on executors.

        Totals are capped at ``MAX_COUNT``. Only hash prefixes are shuffled, so collisions inflate
        about one total in 250. Totals are never underestimated and are consistent across blocks.
        """
        if not count_payloads.num_rows:
            return np.ones(len(hashes), np.int32)
        records = deserialize_payloads(count_payloads)
        indices = pc.index_in(
            pa.array(self._tags(hashes)), records["tag"].combine_chunks()
        )
        return records["total"].combine_chunks().take(indices).fill_null(1).to_numpy()

    @property
    def _stride(self) -> int:
        stride = 1
        while stride * self.fan_out < self.count:
            stride *= self.fan_out
        return stride

    @property
    def _dropped_bits(self) -> np.uint64:
        return np.uint64(35 - self.count.bit_length())

    def _tags(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._dropped_bits).view(np.int64)

    def _grouped(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(min(self.count, self.max_tasks), "block").groupBy(
            "block"
        )


def deserialize_payloads(payloads: pa.Table) -> pa.Table:
    """Deserialize one or more payloads into an unordered table of records. Runs on executors."""
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
        for payload in payloads["parcel"]
    )
    return pa.concat_tables(file.read(use_threads=False) for file in files)


def _make_payload_router(stride: int) -> Callable:
    return lambda key, payloads: _serialize_payloads(
        deserialize_payloads(payloads), key[0].as_py(), stride
    )


def _serialize_payloads(records: pa.Table, sender: int, stride: int) -> pa.Table:
    """Serialize one payload per range of ``stride`` destination blocks.

    Senders are assigned round-robin to a next-hop block within each range.
    """
    next_hops = records["to"].to_numpy() // stride * stride + sender % stride
    if np.any(next_hops[1:] < next_hops[:-1]):
        order = np.argsort(next_hops, kind="stable")
        records, next_hops = records.take(order), next_hops[order]
    int_columns = [
        field.name for field in records.schema if pa.types.is_integer(field.type)
    ]
    offsets, payloads = run_offsets(next_hops), []
    for start, end in pairwise(offsets):
        sink = pa.BufferOutputStream()
        pq.write_table(
            records[start:end],
            sink,
            compression="zstd",
            use_dictionary=False,
            write_statistics=False,
            column_encoding=dict.fromkeys(int_columns, "DELTA_BINARY_PACKED"),
        )
        payloads.append(sink.getvalue().to_pybytes())
    return pa.table([next_hops[offsets[:-1]], payloads], schema=_PAYLOAD_SCHEMA)
