"""Document fingerprints as invertible Bloom lookup tables (IBLTs) of paragraph digests (Eppstein et al., 2011).

Each paragraph digest is inserted into one cell in each of four small subtables. Subtracting the tables of two
versions cancels their shared paragraphs, regardless of document length. The difference is decoded by peeling:
removing the single digest of a pure cell can make other cells pure, until the table is empty or none remain.

A paragraph is a non-blank line, and its digest is the XXH3 hash of its bytes as a signed integer. Paragraph order
and duplicates are ignored, and null texts are treated as empty. None of these functions triggers a shuffle.
"""

import base64
import re
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, struct

from drawlake.llm.arrays import (
    make_batch_udf,
    counts_to_offsets,
    concat_ranges,
    mix64,
    to_struct_array,
)

DEFAULT_CELLS = 32

_NUM_SUBTABLES = 4
_MAX_CELLS_PER_BATCH = 1 << 18
_CELL_DTYPE = np.dtype([("digests", "<u8"), ("checksums", "<u4"), ("count", "<i4")])
_DIFFERENCE_SCHEMA = "decoded boolean, removed array<bigint>, added array<bigint>, likeness double, cells bigint"
# Matches the UTF-8 bytes of one non-whitespace character.
_WORD_CHARACTER_PATTERN = re.compile(
    rb"[^\s\x80-\xFF]|[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3}"
)


def fingerprint(text: Column | str, num_cells: int = DEFAULT_CELLS) -> Column:
    """Return a text's base64-encoded IBLT. Differences of up to about ``num_cells / 2`` paragraphs can be decoded."""
    width = _subtable_width(num_cells)
    return make_batch_udf(
        lambda texts: _serialize_tables(_build_tables(_Paragraphs.of(texts), width)),
        "string",
    )(text)


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Compare two stored fingerprints without their source texts.

    Return a struct with the sorted digests of the ``removed`` and ``added`` paragraphs, and ``likeness``: the Jaccard
    similarity of the paragraph sets, or 1 if both are empty. All three are null, and ``decoded`` is false, if the
    difference is too large for the number of ``cells``, either fingerprint is null, or their sizes differ.
    """
    return make_batch_udf(_compare_stored, _DIFFERENCE_SCHEMA)(
        struct(old, new).cast("struct<old: string, new: string>")
    )


def compare_versions(
    old: Column | str, new: Column | str, num_cells: int = DEFAULT_CELLS
) -> Column:
    """Fingerprint two texts and compare the fingerprints, doubling ``num_cells`` until the difference decodes.

    Return a struct with ``old_fingerprint`` and ``new_fingerprint`` at the initial size, and the ``difference`` as in
    `compare_fingerprints`. Comparisons in one ``select`` share a Python worker, which receives each text once.
    """
    result_schema = f"old_fingerprint string, new_fingerprint string, difference struct<{_DIFFERENCE_SCHEMA}>"
    width = _subtable_width(num_cells)

    # Avoid `make_batch_udf`: Spark runs each such UDF in its own worker, and peeling small slices is slow.
    @arrow_udf(result_schema)
    def compare_texts(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        return _compare_paragraphs(
            width, (_Paragraphs.of(old_texts), _Paragraphs.of(new_texts))
        )

    return compare_texts(
        *(
            (col(text) if isinstance(text, str) else text).cast("string")
            for text in (old, new)
        )
    )


@dataclass(frozen=True)
class _Paragraphs:
    """The paragraph digests of a text batch, from which IBLTs of any size can be built."""

    digests: np.ndarray  # distinct digests of each text, concatenated in text order
    counts: np.ndarray  # distinct digest count per text

    @classmethod
    def of(cls, texts: pa.Array) -> "_Paragraphs":
        digests, counts = array("Q"), array("q")
        for text in texts.cast(pa.large_binary()):
            lines = filter(
                _WORD_CHARACTER_PATTERN.search, (text.as_py() or b"").split(b"\n")
            )
            # Deduplicate lines by digest, since a digest inserted twice could never be peeled.
            unique_digests = set(map(xxhash.xxh3_64_intdigest, lines))
            digests.extend(unique_digests)
            counts.append(len(unique_digests))
        return cls(np.asarray(digests, np.uint64), np.asarray(counts, np.int64))

    def take(self, text_indices: np.ndarray) -> "_Paragraphs":
        counts = self.counts[text_indices]
        return _Paragraphs(
            self.digests[
                concat_ranges(counts_to_offsets(self.counts)[text_indices], counts)
            ],
            counts,
        )


def _subtable_width(num_cells: int) -> int:
    if num_cells < _NUM_SUBTABLES or num_cells % _NUM_SUBTABLES:
        raise ValueError(
            f"The number of cells must be a positive multiple of {_NUM_SUBTABLES}"
        )
    return num_cells // _NUM_SUBTABLES


def _cell_indices(digests: np.ndarray, subtable: int, width: int) -> np.ndarray:
    return (mix64(digests + np.uint64(subtable + 1)) % np.uint64(width)).astype(np.intp)


def _checksums(digests: np.ndarray, signs: np.ndarray) -> np.ndarray:
    return mix64(digests).astype(np.uint32) * signs.astype(np.uint32)


def _update_tables(
    tables: np.ndarray, table_ids: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> None:
    """Insert each digest into the table given by ``table_ids``, or delete it if its sign is -1."""
    cells, width = tables.reshape(-1), tables.shape[2]
    deltas = digests * signs.astype(np.uint64), _checksums(digests, signs), signs
    for subtable in range(_NUM_SUBTABLES):
        flat_indices = (table_ids * _NUM_SUBTABLES + subtable) * width + _cell_indices(
            digests, subtable, width
        )
        for field, values in zip(_CELL_DTYPE.names, deltas):
            np.add.at(cells[field], flat_indices, values)


def _build_tables(paragraphs: _Paragraphs, width: int) -> np.ndarray:
    tables = np.zeros((len(paragraphs.counts), _NUM_SUBTABLES, width), _CELL_DTYPE)
    table_ids = np.repeat(np.arange(len(tables)), paragraphs.counts)
    _update_tables(
        tables, table_ids, paragraphs.digests, np.ones(len(table_ids), np.int32)
    )
    return tables


def _serialize_tables(tables: np.ndarray) -> pa.Array:
    return pa.array(
        [base64.b64encode(table.tobytes()) for table in tables], pa.string()
    )


def _peel_tables(tables: np.ndarray) -> tuple[np.ndarray, ...]:
    """Peel pure cells in place until none remain; return the table index, digest and sign of each recovered entry."""
    width = tables.shape[2]
    active_ids = np.arange(len(tables))
    recovered = []
    for _ in range(_NUM_SUBTABLES * width):
        for subtable in range(_NUM_SUBTABLES):
            positions, slots = np.nonzero(
                np.abs(tables["count"][active_ids, subtable]) == 1
            )
            table_ids = active_ids[positions]
            cells = tables[table_ids, subtable, slots]
            signs = cells["count"]
            digests = cells["digests"] * signs.astype(np.uint64)
            is_pure = (_checksums(digests, signs) == cells["checksums"]) & (
                _cell_indices(digests, subtable, width) == slots
            )
            recovered.append((table_ids[is_pure], digests[is_pure], signs[is_pure]))
            _update_tables(
                tables, table_ids[is_pure], digests[is_pure], -signs[is_pure]
            )
        # A table with no pure cell in any subtable is either empty or cannot be decoded further.
        active_ids = np.flatnonzero(
            np.bincount(
                np.concatenate(
                    [table_ids for table_ids, _, _ in recovered[-_NUM_SUBTABLES:]]
                )
            )
        )
        if not len(active_ids):
            break
    return tuple(map(np.concatenate, zip(*recovered)))


def _decode_difference(old: np.ndarray, new: np.ndarray) -> pa.StructArray:
    residual = old.copy()
    for field in _CELL_DTYPE.names:
        residual[field] -= new[field]
    table_ids, digests, signs = _peel_tables(residual)
    decode_failed = residual.view(np.uint64).any(axis=(1, 2))

    def collect_digests(sign: int) -> tuple[pa.ListArray, np.ndarray]:
        selected_ids = table_ids[signs == sign]
        values = digests[signs == sign].view(np.int64)
        counts = np.bincount(selected_ids, minlength=len(old))
        sorted_digests = values[np.lexsort((values, selected_ids))]
        return (
            pa.ListArray.from_arrays(
                counts_to_offsets(counts), sorted_digests, mask=pa.array(decode_failed)
            ),
            counts,
        )

    (removed, n_removed), (added, n_added) = collect_digests(1), collect_digests(-1)
    union_sizes = old["count"][:, 0].sum(axis=1) + n_added
    similarities = pa.array(
        1 - (n_removed + n_added) / np.maximum(union_sizes, 1), mask=decode_failed
    )
    num_cells = np.full(len(old), _NUM_SUBTABLES * old.shape[2])
    return to_struct_array(
        decoded=~decode_failed,
        removed=removed,
        added=added,
        likeness=similarities,
        cells=num_cells,
    )


def _replace_at_indices(
    results: pa.Array, indices: np.ndarray, replacements: pa.Array
) -> pa.Array:
    source_indices = np.arange(len(results))
    source_indices[indices] = len(results) + np.arange(len(indices))
    return pa.concat_arrays([results, replacements]).take(source_indices)


def _compare_paragraphs(
    width: int, versions: tuple[_Paragraphs, _Paragraphs]
) -> pa.StructArray:
    old, new = (_build_tables(version, width) for version in versions)
    difference = _decode_difference(old, new)
    while len(
        failed_indices := np.flatnonzero(~np.asarray(difference.field("decoded")))
    ):
        width *= 2
        batch_size = max(_MAX_CELLS_PER_BATCH // (_NUM_SUBTABLES * width), 1)
        batches = np.split(
            failed_indices, range(batch_size, len(failed_indices), batch_size)
        )
        retry_results = [
            _decode_difference(
                *(_build_tables(version.take(batch), width) for version in versions)
            )
            for batch in batches
        ]
        difference = _replace_at_indices(
            difference, failed_indices, pa.concat_arrays(retry_results)
        )
    return to_struct_array(
        old_fingerprint=_serialize_tables(old),
        new_fingerprint=_serialize_tables(new),
        difference=difference,
    )


def _compare_stored(pairs: pa.StructArray) -> pa.StructArray:
    old, new = (
        [base64.b64decode(encoded or "") for encoded in version.to_pylist()]
        for version in pairs.flatten()
    )
    sizes = np.array(
        [
            len(old_bytes) * (len(old_bytes) == len(new_bytes))
            for old_bytes, new_bytes in zip(old, new)
        ]
    )
    empty_batch = np.zeros((0, _NUM_SUBTABLES, 1), _CELL_DTYPE)
    results = pa.array(
        [{"decoded": False}] * len(pairs),
        _decode_difference(empty_batch, empty_batch).type,
    )
    for size in np.unique(sizes[sizes > 0]):
        indices = np.flatnonzero(sizes == size)
        cell_arrays = (
            np.frombuffer(b"".join(version[index] for index in indices), _CELL_DTYPE)
            for version in (old, new)
        )
        results = _replace_at_indices(
            results,
            indices,
            _decode_difference(
                *(
                    cells.reshape(len(indices), _NUM_SUBTABLES, -1)
                    for cells in cell_arrays
                )
            ),
        )
    return results
