"""Deduplicate passages across a corpus using line-level content-defined chunking.

A rolling hash over the last few line hashes determines chunk boundaries, so a passage is split the same way
wherever it appears. Short passages and the edges of longer ones share a chunk with the surrounding text, so each
pair of consecutive non-blank lines is also a chunk. These pairs fully cover any repeated passage.
A long line counts as a passage by itself and gets its own chunk.

Only hashes are shuffled to find duplicate candidates, and only candidates are compared byte for byte. Both steps
aggregate before the shuffle, so even a passage found in a third of all documents does not become a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from drawlake.llm.tables import document_key, unpack_row, pack_row
from drawlake.operators.joins import skew_join
from drawlake.storage import materialize

# Lines with at most this many words, such as headings or greetings, are not treated as duplicates on their own.
SHORT_LINE_WORDS = 50


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, spacing: int = 2
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add the ``removed_chunks`` and ``removed_lines`` counts.

    Occurrences are ordered by ``doc_id`` (nulls last) and then by position, and each line's first occurrence is kept.
    A repeated passage with at least two non-blank lines is removed from its first non-blank line to its last, as is
    a single repeated line of more than `SHORT_LINE_WORDS` words. All other lines keep their bytes and order. Null
    text stays null, and text with every line removed becomes empty. Adjacent or overlapping removed chunks count as
    one. Rows with the same id and text are treated as one document and get the same result.

    The rolling hash covers ``window`` lines and flags about one in every ``spacing`` lines. A chunk ends at each
    flagged line that follows an unflagged one, giving an average chunk length of four lines with the defaults.
    """
    if window < 1 or spacing < 2:
        raise ValueError(
            "The window needs at least one line, and the spacing at least two"
        )
    chunks = materialize(line_chunks(docs, window, spacing), "line-chunks")
    duplicate_hashes = (
        chunks.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = (
        skew_join(chunks, duplicate_hashes, ["hash"])
        .groupBy("document")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("suspects"))
    )
    docs_with_candidates = docs.select(
        pack_row(), document_key().alias("document")
    ).join(candidates, "document", "left")
    # Read the text through the whole row so both consumers get the same column pruning and reuse one shuffle.
    docs_with_candidates = docs_with_candidates.withColumn(
        "lines", transform(array("row"), lambda row: split(row.text, "\n"))[0]
    )

    def get_line_indices(candidate_index: Column) -> Column:
        return _index_range(
            col("suspects")[candidate_index].start, col("suspects")[candidate_index].end
        )

    # Array set operations run in linear time only for primitive types, so refer to candidates and lines by index.
    duplicate_indices = array_except(
        _index_range(lit(0), size("suspects")), coalesce("firsts", array())
    )
    annotated_docs = docs_with_candidates.join(
        _first_occurrences(docs_with_candidates), "document", "left"
    )
    annotated_docs = annotated_docs.withColumn(
        "removed",
        array_distinct(flatten(transform(duplicate_indices, get_line_indices))),
    )
    retained_lines = _lines_at(
        array_except(_index_range(lit(0), size("lines")), "removed")
    )
    return unpack_row(
        annotated_docs,
        text=when(size("removed") > 0, array_join(retained_lines, "\n")).otherwise(
            col("row.text")
        ),
        removed_chunks=size(
            array_except("removed", transform("removed", lambda index: index + 1))
        ),
        removed_lines=size("removed"),
    )


def line_chunks(docs: DataFrame, window: int = 2, spacing: int = 2) -> DataFrame:
    """Return one row per chunk that is a single long line or has at least two non-blank lines.

    The columns are ``document``, the line range ``start`` (inclusive) to ``end`` (exclusive), and ``hash``.
    """
    doc_lines = docs.select(
        document_key().alias("document"), split("text", "\n").alias("lines")
    )
    doc_lines = doc_lines.withColumn(
        "hashes", transform("lines", lambda line: xxhash64(line))
    )
    doc_lines = doc_lines.withColumn(
        "marks", _boundary_flags(col("hashes"), window, spacing)
    )
    doc_lines = doc_lines.withColumn("cuts", _chunk_boundaries(col("marks")))
    doc_lines = doc_lines.withColumn("filled", _matching_line_indices(r"\S"))

    def has_multiple_nonblank_lines(span: Column) -> Column:
        return (
            size(
                F.filter(
                    _lines_between(span.start, span.end), lambda line: line.rlike(r"\S")
                )
            )
            >= 2
        )

    def add_hash(span: Column) -> Column:
        return span.withField("hash", xxhash64(_lines_between(span.start, span.end)))

    chunk_spans = zip_with(
        array_prepend("cuts", 0), array_append("cuts", size("lines")), _span
    )
    pair_spans = transform(
        F.slice("filled", 2, size("lines")),
        lambda last, i: _span(col("filled")[i], last + 1),
    )
    # Content-defined chunks with exactly two lines are already covered by the pairs.
    spans = concat(
        F.filter(
            chunk_spans,
            lambda span: (span.end - span.start > 2)
            & has_multiple_nonblank_lines(span),
        ),
        pair_spans,
    )
    long_line_indices = _matching_line_indices(
        rf"^\s*+(?:\S++\s++){{{SHORT_LINE_WORDS}}}\S"
    )
    spans = concat(
        spans, transform(long_line_indices, lambda index: _span(index, index + 1))
    )
    return doc_lines.select("document", inline(transform(spans, add_hash)))


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _matching_line_indices(pattern: str) -> Column:
    """Return the indices of the ``lines`` that contain a match for ``pattern``."""
    return array_compact(
        transform("lines", lambda line, index: when(line.rlike(pattern), index))
    )


def _shift_array_right(values: Column, steps: int, fill_value: Column) -> Column:
    """Shift an array right by ``steps`` positions, padding with ``fill_value`` and preserving its length."""
    return F.slice(concat(array_repeat(fill_value, steps), values), 1, size(values))


def _boundary_flags(hashes: Column, window: int, spacing: int) -> Column:
    """Flag each line where the cyclic polynomial hash of the trailing window is a multiple of ``spacing``."""

    def xor_lagged_hashes(acc: Column, lag: int) -> Column:
        return zip_with(
            acc,
            _shift_array_right(hashes, lag, lit(0).cast("bigint")),
            lambda value, lagged: value.bitwiseXOR(
                shiftleft(lagged, lag) + shiftrightunsigned(lagged, 64 - lag)
            ),
        )

    rolling_hashes = hashes
    for lag in range(1, window):
        rolling_hashes = xor_lagged_hashes(rolling_hashes, lag)
    return transform(rolling_hashes, lambda value: value % spacing == 0)


def _chunk_boundaries(flags: Column) -> Column:
    """Return the line offsets at which to split a text. Splitting never creates a single-line chunk."""
    rising_edges = zip_with(
        flags,
        _shift_array_right(flags, 1, lit(True)),
        lambda flag, previous: flag & ~previous,
    )
    interior_edges = F.slice(rising_edges, 1, greatest(size(flags) - 2, lit(0)))
    return array_compact(
        transform(
            interior_edges, lambda is_boundary, index: when(is_boundary, index + 1)
        )
    )


def _first_occurrences(docs_with_candidates: DataFrame) -> DataFrame:
    """Return, per document, the indices of the candidate chunks that are first occurrences.

    Chunks are compared byte for byte, so a hash collision never causes a removal.
    """
    candidate_texts = transform(
        "suspects",
        lambda span, index: struct(
            index.alias("number"),
            array_join(_lines_between(span.start, span.end), "\n").alias("body"),
        ),
    )
    return (
        docs_with_candidates.select("document", inline(candidate_texts))
        .groupBy("body")
        .agg(F.min(struct("document", "number")).alias("first"))
        .groupBy(col("first.document").alias("document"))
        .agg(collect_list("first.number").alias("firsts"))
    )


def _lines_between(start: Column, end: Column) -> Column:
    """Return ``lines[start:end]``. ``slice`` would copy the whole array per span, which is quadratic on long texts."""
    return _lines_at(_index_range(start, end))


def _index_range(start: Column, end: Column) -> Column:
    return when(end > start, sequence(start, end - 1)).otherwise(array())


def _lines_at(indices: Column) -> Column:
    return transform(indices, lambda index: col("lines")[index])
