"""Executor-side NumPy and Arrow helpers for splitting text batches into bounded blocks, tokenising and hashing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 4_000_000

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Added to each row's text size so that a block of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 64
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_block_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices whose ``sizes`` sum to at most ``max_size``. An oversized row gets its own slice."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_block_slices(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` bytes each, without splitting any text."""
    return iter_block_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default is meant for narrow rows, and both the JVM and Python keep several off-heap copies of a batch. The
    setting is not restored afterwards, because a plan may run long after it is built.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def apply_in_blocks(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of texts in an Arrow UDF, so task memory scales with block size, not batch size."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in iter_text_block_slices(texts, max_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for every filter on its result.
    return arrow_udf(process_batch, result_type).asNondeterministic()(
        make_valid_utf8(text)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def make_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose rows are the slices of ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def make_byte_mask(predicate: Callable[[bytes], bool]) -> np.ndarray:
    """Build a boolean lookup table by evaluating ``predicate`` on all 256 byte values."""
    return np.array([predicate(bytes([value])) for value in range(256)])


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``strings``, which must not contain nulls."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`to_byte_buffer`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_line_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`to_byte_buffer`, but append a newline to each text as a separator and treat nulls as empty."""
    return to_byte_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII bytes A-Z."""
    return _LOWERCASE_TABLE.take(data)


@dataclass(frozen=True)
class Words:
    """The words of a block of texts as byte ranges of ``data``. Text i has the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_byte_mask: np.ndarray) -> "Words":
        """Lowercase A-Z and tokenise into maximal runs of the bytes allowed by ``word_byte_mask``."""
        data, text_offsets = to_line_buffer(texts)
        return cls.marked(lower_ascii(data), text_offsets, word_byte_mask.take(data))

    @classmethod
    def marked(
        cls, data: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        """Tokenise the output of :func:`to_line_buffer` into maximal runs of bytes where ``in_word`` is true."""
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return from_byte_buffer(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        word_idx, chunk_idx = expand_runs(n_chunks)
        uint64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        chunks = (
            uint64_view[self.starts[word_idx] + 8 * chunk_idx]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * chunk_idx, 8)]
        )
        chunk_hashes = mix(mix(chunks) + chunk_idx.astype(np.uint64))
        return np.add.reduceat(
            chunk_hashes, counts_to_offsets(n_chunks)[:-1]
        ) + lengths.astype(np.uint64)
