"""Shared Arrow and NumPy utilities for vectorized processing of text batches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# A batch includes the row that crosses this limit, so leave headroom for it to usually fit one `make_batch_udf` slice.
_BATCH_BYTES = 3 << 19


def get_batch_limit(spark: SparkSession) -> str:
    """Return the session's `BATCH_BYTES_CONFIG_KEY` value if set, or a default suited to full documents.

    By default Spark sends Python up to 10,000 rows or 64 MB per batch. The JVM and Python both hold several off-heap
    copies of a batch and retain much of that memory after the task. Slicing in Python is too late to prevent this.
    """
    return spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) or str(_BATCH_BYTES)


def make_batch_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = 2 << 20,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to slices of at most ``slice_bytes``, or to one oversized value.

    Invalid UTF-8 bytes in a string column are replaced with U+FFFD first.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _slices(batch, slice_bytes):
                yield batch_fn(_replace_invalid_utf8(batch_slice))
                # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
                pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)


def _slices(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    if len(values) <= 1 or values.nbytes <= limit:
        yield values
    else:
        yield from _slices(values[: len(values) // 2], limit)
        yield from _slices(values[len(values) // 2 :], limit)


def _replace_invalid_utf8(values: pa.Array) -> pa.Array:
    if values.type in (pa.string(), pa.large_string()):
        try:
            values.validate(full=True)
        except pa.ArrowInvalid:
            encoded = values.cast(pa.large_binary()).to_pylist()
            return pa.array(
                [
                    None if data is None else data.decode(errors="replace")
                    for data in encoded
                ],
                values.type,
            )
    return values


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    matrix: np.ndarray, missing: np.ndarray | None = None
) -> pa.ListArray:
    """Convert each matrix row to a list, or to null where the ``missing`` mask is true."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if missing is None else pa.array(missing)
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), width)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at ``starts[i]`` and have length ``counts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def digests(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class Tokens:
    """The words or lines of a text batch, dictionary-encoded so that each distinct token is processed once."""

    vocabulary: pa.Array
    ids: np.ndarray  # vocabulary index of each token, in text order
    owners: np.ndarray  # index of the text containing each token
    counts: np.ndarray  # token count per text

    @classmethod
    def words(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts into words matching `WORD_PATTERN`. Null texts yield no tokens."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        return cls._chosen(token_lists, pc.not_equal(token_lists.values, ""))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Tokens":
        """Split texts on line feeds and drop blank lines. Null texts yield no tokens."""
        token_lists = pc.split_pattern(texts.fill_null(""), "\n")
        return cls._chosen(
            token_lists,
            pc.match_substring_regex(token_lists.values, WORD_PATTERN.rstrip("+")),
        )

    @classmethod
    def _chosen(cls, token_lists: pa.ListArray, wanted: pa.Array) -> "Tokens":
        encoded = token_lists.values.filter(wanted).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(wanted).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            np.bincount(text_indices, minlength=len(token_lists)),
        )

    def total(self, vocab_weights: pa.Array | np.ndarray) -> np.ndarray:
        """Sum the token weights of each text, given one weight per vocabulary entry."""
        return np.bincount(
            self.owners, np.asarray(vocab_weights)[self.ids], len(self.counts)
        ).astype(float)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, token id and frequency of each text's distinct tokens, ordered by text."""
        vocab_size = max(len(self.vocabulary), 1)
        pair_keys, frequencies = np.unique(
            self.owners * vocab_size + self.ids, return_counts=True
        )
        return pair_keys // vocab_size, pair_keys % vocab_size, frequencies

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the sliding window of ``size`` tokens starting at each token, truncated at the end of its text."""
        positions = np.arange(len(self.ids)) + self.owners * size
        padded = np.zeros(len(self.ids) + (len(self.counts) + 1) * size, np.uint64)
        padded[positions] = digests(self.vocabulary)[self.ids]
        multipliers = mix64(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
        hashes = np.zeros(len(padded) - size, np.uint64)
        for offset, multiplier in enumerate(multipliers):
            hashes += padded[offset : offset + len(hashes)] * multiplier
        return hashes[positions]

    def first_places(self, counts: np.ndarray) -> np.ndarray:
        """Return the flat indices of the first ``counts[i]`` tokens of each text ``i``."""
        return concat_ranges(counts_to_offsets(self.counts)[:-1], counts)
