"""Tokenize full texts using a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer never merges across word boundaries, and most words in a corpus are repeats.
Texts are therefore split where the tokenizer would split them anyway, and it is only called for
words missing from the worker's cache. The token ids match those from encoding each text whole.
"""

import json
import os
import re
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.arrays import binary_array
from panelcast.llm.text import Texts, iter_text_batches, text_bytes

ENCODE_BATCH_BYTES = 8 << 20
MAX_CACHE_BYTES = 160 << 20

_BYTES_PER_ENTRY = 150

# An optional space, then Latin, Greek or Cyrillic letters: the pre-tokenizer never splits these.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+")
# A byte-level vocabulary maps unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes text columns without adding special tokens, truncating or padding."""

    def __init__(self, definition: str, remembered_bytes: int = MAX_CACHE_BYTES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._cuts = _safe_split_table(json.loads(definition))
        self._is_byte_level = bool(self._cuts.any())
        self._model = self._tokenizer.model
        self._known: dict[bytes, bytes] = {}
        self._held, self._limit = 0, remembered_bytes

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts have no tokens."""
        data, offsets = text_bytes(texts)
        word_offsets = self._word_offsets(data, offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        id_bytes, byte_offsets = text_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.uint32),
            byte_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )

    def _word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_split = np.zeros(len(data) + 3, bool)
        is_split[1 : len(data)] = self._cuts[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        # Non-ASCII whitespace starts with one of these bytes; whitespace runs must not be split.
        is_split[np.flatnonzero(data == 0xC2) + 2] = False
        is_split[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
        line_starts = (
            np.flatnonzero(is_split[: len(data)][:-1] & (data[:-1] == 0x0A)) + 1
        )
        is_split[line_starts] = self._is_byte_level & (
            (data[line_starts] | 0x20) - ord("a") < 26
        )
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        words = unique_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            word = words[index]
            encoded[index] = self._known[word] = array(
                "I", self._encode_word(word)
            ).tobytes()
            self._held += len(word) + len(encoded[index]) + _BYTES_PER_ENTRY
        if self._held > self._limit:
            self._forget_latest()
        return pa.array(encoded, pa.large_binary())

    def _encode_word(self, word: bytes) -> list[int]:
        """Encode one word, skipping pre-tokenization for plain words, which need no splitting."""
        text = word.decode(errors="replace")
        if self._is_byte_level and _PLAIN_WORD.fullmatch(text):
            byte_level_text = word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            return [token.id for token in self._model.tokenize(byte_level_text)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget_latest(self) -> None:
        """Evict the newest cache entries first, since frequent words tend to be cached early."""
        while self._held > self._limit * 0.75:
            word, ids = self._known.popitem()
            self._held -= len(word) + len(ids) + _BYTES_PER_ENTRY


def _safe_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that always have a token boundary between them.

    This is only known for byte-level tokenizers with bracketed added tokens. For any other
    tokenizer the table is all false, so texts are encoded without splitting.
    """
    can_split = np.zeros((256, 256), bool)
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and all(re.fullmatch(r"[<\[]\S+", token["content"]) for token in added)
    ):
        can_split[0x21:, list(b" \t\r\n")] = True
        can_split[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for token in added:
            content = list(token["content"].encode())
            can_split[content[:-1], content[1:]] = False
    return can_split.ravel()


class BroadcastEncoder:
    """Broadcasts a tokenizer file so it is sent once per executor and loaded once per worker."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def get(self) -> Encoder:
        """Return this worker's encoder, whose cache persists across tasks. Call inside a task."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Return the number of tokens in the full text, or 0 if it is null."""
    encoder = BroadcastEncoder(SparkSession.active(), tokenizer_file)

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            np.diff(encoder.get().encode(batch)[1])
            for batch in iter_text_batches(texts, ENCODE_BATCH_BYTES)
        ]
        return pa.array(np.concatenate(counts), pa.int64())

    return count_tokens(text)
