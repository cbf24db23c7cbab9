"""Splitting and hashing the words of a batch of texts inside a task, without a loop over words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOC = "doc struct<id: bigint, text_hash: bigint>"

# Texts are worked on in chunks of about this size, which bounds the memory of a task. A longer
# text is never cut; it ends its chunk.
CHUNK_BYTES = 1 << 21

_ROW_BYTES = 16
_LONG_WORD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    columns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a function to chunks of rows; it returns one array for each of the DDL ``columns``."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def on_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (
                x for x in batch.columns if x.type in (pa.string(), pa.large_string())
            )
            for start, end in chunk_ranges(*texts, chunk_bytes=chunk_bytes):
                yield pa.record_batch(list(function(batch[start:end])), schema=schema)

    return rows.mapInArrow(on_batches, columns)


def chunk_ranges(
    *texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Half-open ranges that cover the rows of text columns, each of about ``chunk_bytes``."""
    offsets = sum(utf8_buffers(column)[1][:-1] for column in texts)
    chunk_numbers = (offsets + np.arange(len(offsets)) * _ROW_BYTES) // chunk_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_numbers, prepend=-1)).tolist(), len(offsets)]
    )


def byte_class(members: bytes) -> np.ndarray:
    """A table that tells for each byte value whether it is one of the members."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_class(b" \t\n\x0b\x0c\r")


class WordSpans:
    """The words of some texts, as byte ranges in order; a word is a run of non-separators."""

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> None:
        self.data, offsets = utf8_buffers(texts)
        self._inside = (~separators).take(self.data)
        continues = np.zeros(len(self.data) + 1, dtype=bool)
        continues[1:-1] = self._inside[:-1] & self._inside[1:]
        continues[offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues[1:]) + 1
        self.first = np.searchsorted(self.starts, offsets)
        """Per text, the number of its first word; then the number of all words."""
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Per word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """The words themselves."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(
            np.int32
        )
        buffers = pa.py_buffer(offsets), pa.py_buffer(self.data[self._inside])
        return pa.StringArray.from_buffers(len(self.starts), *buffers)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first bytes."""
        lengths = np.clip(self.ends - self.starts, 0, max_bytes)
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        eight_at = np.ndarray(
            len(self.data) + 1, dtype="<u8", buffer=padded, strides=(1,)
        )
        hashes = mix64(eight_at[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64) * _HASH_MULTIPLIER
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = lengths[longer] - done
            part = (
                eight_at[self.starts[longer] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = mix64(hashes[longer] ^ part)
            longer = longer[left > 8]
        for word in longer:
            start = self.starts[word]
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[word]]
            )
        return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the constants of the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words, by its first word."""
    grams = np.zeros(max(0, len(word_hashes) - length + 1), dtype=np.uint64)
    for shift in range(length):
        grams *= _HASH_MULTIPLIER
        grams += word_hashes[shift : shift + len(grams)]
    return mix64(grams)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Consecutive values as lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string array, and where each string starts and the last one ends."""
    if len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, width, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content, (offsets - offsets[0]).astype(np.int64)
