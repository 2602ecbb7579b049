"""Store token ids as flat binary files, with Elias-Fano encoded document boundaries.

A folder holds the corpus sorted by document id and split into shards::

    shards/<name>.ids     concatenated token ids, little-endian, suitable for memory mapping
    shards/<name>.index   a header, then two Elias-Fano sequences: boundaries and document ids
    manifest/             Parquet, one row per shard, including its global token offset

No offset table is stored: a document is located with a select query on the encoded boundaries,
which take about 12 bits for a document of a thousand tokens.

Each task attempt writes to unique file names, and the manifest lists only the attempts that
Spark committed. Orphaned files from a lost executor are therefore never read.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.arrays import binary_array, lengths_to_offsets, iter_batch_slices
from panelcast.llm.blocks import Blocks
from panelcast.llm.elias_fano import EliasFano
from panelcast.llm.scratch import materialize
from panelcast.llm.text import iter_text_batches
from panelcast.llm.tokenizing import ENCODE_BATCH_BYTES, Encoder, BroadcastEncoder
from panelcast.operators.ordering import running_totals
from panelcast.sources.folders import qualify_path, save_table

_MAGIC = b"EFTOKEN1"
# Magic bytes, token id width in bytes, and the first document id.
_HEADER = "<8sIq"
_MANIFEST_SCHEMA = (
    "shard int, name string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, "
    "index_bytes long"
)
_READ_BATCH_SIZE = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, write the shards and return the manifest.

    Each shard covers about ``shard_bytes`` of text. Token ids are stored in two bytes if they all
    fit, otherwise in four. Fails if the folder already has a manifest.

    A null or empty text is encoded as just ``eos_token_id``. Rows with a null id are dropped. Rows
    with duplicate ids are all written, ordered by text. Other columns are ignored, and empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    encoder = BroadcastEncoder(spark, tokenizer_file)
    shard_folder = qualify_path(spark, f"{folder}/shards")
    texts = docs.select(
        docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text")
    ).where(F.col("doc_id").isNotNull())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first := next(batches, None):
            yield _write_shard(
                chain([first], batches), shard_folder, encoder.get(), eos_token_id
            )

    shards = materialize(
        texts.repartitionByRange(Blocks.for_texts(texts, shard_bytes).count, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    with_offsets = running_totals(shards, [], "shard", ["n_tokens"])
    manifest = with_offsets.select(
        *shards.columns, F.col("n_tokens_before").alias("start")
    )
    return save_table(manifest, f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, tokens_per_task: int = 1 << 25
) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the global token offset. ``ids`` holds little-endian unsigned 32-bit integers,
    regardless of their width on disk. Each task reads about ``tokens_per_task`` tokens.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    shard_folder = qualify_path(spark, f"{folder}/shards")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenShard(f"{shard_folder}/{entry['name']}").batches(
                entry["start"]
            )

    num_shards, total_tokens = manifest.agg(F.count("*"), F.sum("n_tokens")).first()
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        ceil((total_tokens or 1) / tokens_per_task), min(num_shards, parallelism)
    )
    return manifest.repartitionById(num_partitions, "shard").mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def fill_sequences(sequences: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each packed sequence's ``sequence_id``, ``capacity`` and token ``ids`` in piece order.

    ``documents`` comes from ``read_token_files`` and must be unique on ``doc_id``. No padding is
    added.
    """
    pieces = F.posexplode(F.arrays_zip("doc_ids", "starts", "lengths")).alias(
        "place", "piece"
    )
    piece_token_ids = F.expr(
        "substring(ids, int(4 * piece.starts + 1), int(4 * piece.lengths))"
    )
    return (
        sequences.select("sequence_id", "capacity", pieces)
        .join(documents.hint("merge"), F.col("piece.doc_ids") == F.col("doc_id"))
        .withColumn("ids", piece_token_ids)
        .groupBy("sequence_id", "capacity")
        .agg(F.expr("listagg(ids) WITHIN GROUP (ORDER BY place)").alias("ids"))
    )


class TokenShard:
    """Random-access reader for one shard, suitable for a training data loader.

    ``path`` is the URI or absolute path of its two files, without their extensions.
    """

    def __init__(self, path: str):
        self._files, self._path = fs.FileSystem.from_uri(path)
        with self._files.open_input_stream(f"{self._path}.index") as stream:
            index = stream.read()
        magic, id_width, self._first_doc_id = struct.unpack_from(_HEADER, index)
        if magic != _MAGIC:
            raise ValueError(f"{path}.index is not the index of a token shard")
        self._id_type = np.dtype(f"<u{id_width}")
        self._boundaries, next_offset = EliasFano.from_bytes(
            index, struct.calcsize(_HEADER)
        )
        self._doc_ids, _ = EliasFano.from_bytes(index, next_offset)

    def __len__(self) -> int:
        return self._doc_ids.count

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position``."""
        return self._read(*self._boundaries.select([position, position + 1]).tolist())

    def batches(self, shard_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order, as record batches with the ``read_token_files`` schema."""
        positions = np.arange(len(self) + 1)
        doc_offsets = self._boundaries.select(positions).astype(np.int64)
        for rows in iter_batch_slices(doc_offsets, _READ_BATCH_SIZE):
            batch_offsets = doc_offsets[rows.start : rows.stop + 1]
            token_ids = self._read(batch_offsets[0], batch_offsets[-1]).astype("<u4")
            columns = {
                "doc_id": self._doc_ids.select(positions[rows]).view(np.int64)
                + self._first_doc_id,
                "start": shard_offset + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "ids": binary_array(token_ids, batch_offsets - batch_offsets[0]).cast(
                    pa.binary()
                ),
            }
            yield pa.record_batch(columns)

    def _read(self, start: int, end: int) -> np.ndarray:
        id_width = self._id_type.itemsize
        with self._files.open_input_file(f"{self._path}.ids") as file:
            data = file.read_at((end - start) * id_width, start * id_width)
        return np.frombuffer(data, self._id_type, end - start)


def _write_shard(
    batches: Iterable[pa.RecordBatch], folder: str, encoder: Encoder, eos_token_id: int
) -> pa.RecordBatch:
    shard_id = TaskContext.get().partitionId()
    name = f"{shard_id:07d}-{uuid4().hex}"
    filesystem, base_path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(base_path)
    id_width = 2 if max(encoder.largest_id, eos_token_id) < 1 << 16 else 4

    doc_ids, lengths = [], []
    with filesystem.open_output_stream(f"{base_path}/{name}.ids") as stream:
        for batch in batches:
            doc_ids.append(batch["doc_id"].to_numpy().copy())
            for texts in iter_text_batches(batch["text"], ENCODE_BATCH_BYTES):
                token_ids, offsets = encoder.encode(texts)
                stream.write(
                    np.insert(
                        token_ids.astype(f"<u{id_width}"), offsets[1:], eos_token_id
                    )
                )
                lengths.append(np.diff(offsets) + 1)
    doc_ids = np.concatenate(doc_ids)
    doc_offsets = lengths_to_offsets(np.concatenate(lengths))

    index = (
        struct.pack(_HEADER, _MAGIC, id_width, doc_ids[0])
        + EliasFano.encode(doc_offsets).to_bytes()
        + EliasFano.encode((doc_ids - doc_ids[0]).view(np.uint64)).to_bytes()
    )
    with filesystem.open_output_stream(f"{base_path}/{name}.index") as stream:
        stream.write(index)
    manifest_entry = {
        "shard": pa.array([shard_id], pa.int32()),
        "name": [name],
        "first_doc_id": doc_ids[:1],
        "last_doc_id": doc_ids[-1:],
        "n_docs": [len(doc_ids)],
        "n_tokens": doc_offsets[-1:],
        "index_bytes": [len(index)],
    }
    return pa.record_batch(manifest_entry)
