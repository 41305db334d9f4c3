"""Text columns as flat UTF-8 buffers, so a task can process many texts per NumPy call."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from labor_signals.llm.arrays import iter_bounded_slices

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_BYTE = 0x20

# Peak memory is a multiple of the input size, so Arrow batches are sliced to about this size.
SLICE_BYTES = 2**20


def build_translation_table(
    separators: str = string.whitespace, lower: bool = False
) -> bytes:
    """Build a byte table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map every byte through the translation table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def flatten_to_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts, each followed by `terminator`, and the offsets.

    Nulls are treated as empty strings.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if terminator:
        empty = pa.scalar(b"", texts.type)
        separator = pa.scalar(terminator, texts.type)
        texts = pc.binary_join_element_wise(texts, empty, separator)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap `data` as an Arrow binary array split at `offsets`, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `target_bytes` bytes, splitting the column at row boundaries.

    Unused Arrow memory is released to the OS once the iterator is exhausted. Python workers outlive
    their tasks and would otherwise retain their peak memory while the executor does other work.
    """
    yield from iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    text: Column | str,
    make_mapper: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one value per text with an Arrow UDF.

    `make_mapper` is called once per task, and the function it returns once per slice of texts.
    """

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for texts in batches:
            for chunk in text_slices(texts, slice_bytes):
                yield mapper(texts[chunk])

    # Stop the optimizer from re-evaluating the expensive UDF in every filter on its result.
    return map_batches.asNondeterministic()(text)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, concatenated with one space after each word.

    Word i is `data[starts[i] : starts[i + 1] - 1]`. Text t has words `first[t]` to `first[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes = build_translation_table()) -> "Words":
        """Split the texts on the bytes that the translation table maps to spaces."""
        data, offsets = flatten_to_bytes(texts, b" ")
        data = translate(data, table)
        is_word_byte = data != SPACE_BYTE
        is_word_end = np.append(False, is_word_byte[:-1]) & ~is_word_byte
        data = data[is_word_byte | is_word_end]
        starts = np.append(0, np.flatnonzero(data == SPACE_BYTE) + 1)
        return cls(data, starts, np.searchsorted(np.flatnonzero(is_word_end), offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        words = to_binary_array(self.data, self.starts).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[words.indices.to_numpy()]
