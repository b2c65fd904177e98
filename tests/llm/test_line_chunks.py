"""Tests that check line chunk deduplication against a sequential reference implementation."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from corpus_pipeline import remove_repeated_lines
from drawlake.llm import line_chunks as chunking
from drawlake.llm.line_chunks import line_chunks, remove_repeated_chunks
from tests.comparison import sort_rows, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_paragraphs,
    random_line,
    words_of,
)


def reference_deduplicate(texts, hashes, window, spacing):
    """Sequentially remove previously seen chunks and line pairs, returning (text, removed line count) per input."""
    seen, results = set(), []
    for text in texts:
        lines, chunks, was_marked = text.split("\n"), [[]], True
        for index, line in enumerate(lines):
            rolling_hash = 0
            for offset, window_line in enumerate(lines[index::-1][:window]):
                line_hash = hashes[window_line] % 2**64
                rolling_hash ^= (line_hash << offset | line_hash >> 64 - offset) % 2**64
            is_marked = (rolling_hash - (rolling_hash >> 63 << 64)) % spacing == 0
            chunks[-1].append(index)
            if is_marked and not was_marked and index < len(lines) - 2:
                chunks.append([])
            was_marked = is_marked
        nonblank_indices, removed_indices = [
            index for index, line in enumerate(lines) if words_of(line)
        ], set()
        spans = {
            (chunk[0], chunk[-1])
            for chunk in chunks
            if len(set(chunk) & set(nonblank_indices)) >= 2
        }
        spans |= {
            (index, index)
            for index in nonblank_indices
            if len(words_of(lines[index])) > 50
        }
        for first, last in sorted(spans | set(pairwise(nonblank_indices))):
            chunk = tuple(lines[first : last + 1])
            if chunk in seen:
                removed_indices.update(range(first, last + 1))
            seen.add(chunk)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        results.append(("\n".join(remaining_lines), len(lines) - len(remaining_lines)))
    return results


@pytest.mark.parametrize(("window", "spacing"), [(2, 2), (1, 3), (3, 4)])
def test_matches_sequential_reference(spark, window, spacing):
    rng = random.Random(window)
    pool = ["", " ", "é\r", *random_paragraphs(rng, 5), *random_paragraphs(rng, 1, 51)]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 30))) for _ in range(150)]
    texts += texts[:1] * 75
    hashes = dict(
        spark.range(1)
        .select(explode(lit(pool)))
        .select("col", xxhash64("col"))
        .collect()
    )
    result = remove_repeated_chunks(
        documents(spark, enumerate(texts)), window, spacing
    ).orderBy("doc_id")
    assert result.select("text", "removed_lines").collect() == reference_deduplicate(
        texts, hashes, window, spacing
    )


def test_detects_duplicate_passage_at_any_offset(spark):
    rng = random.Random(4)
    passage = [f"line {number}" for number in range(200_000)]
    unique_lines = [random_paragraphs(rng, 2 * offset) for offset in range(4)]
    texts = [
        "\n".join(lines[: len(lines) // 2] + passage + lines[len(lines) // 2 :])
        for lines in unique_lines
    ]
    first_row, *later_rows = (
        remove_repeated_chunks(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert first_row.text == texts[0]
    for row, lines in zip(later_rows, unique_lines[1:]):
        assert row.removed_lines > 199_970 and set(lines) <= set(row.text.split("\n"))


def texts_with_shared_passages():
    """Return texts with shared passages of 2 to 8 lines between unique lines, and the expected deduplicated texts."""
    rng, texts, expected = random.Random(5), [], []
    for length in [*range(2, 9)] * 5:
        passage = rng.choice(["\n", "\n", "\n\n"]).join(
            random_paragraphs(rng, length, 27)
        )
        for copy_index in range(5):
            before, after = (
                random_paragraphs(rng, rng.randint(0, 3)) for _ in range(2)
            )
            texts.append("\n".join([*before, passage, *after]))
            expected.append("\n".join(before + after) if copy_index else texts[-1])
    return texts, expected


def test_fully_removes_short_duplicate_passages_regardless_of_context(spark):
    texts, expected = texts_with_shared_passages()
    rows = (
        remove_repeated_chunks(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == expected
    assert [row.removed_chunks for row in rows] == [
        int(text != cleaned) for text, cleaned in zip(texts, expected)
    ]


def test_deduplicates_long_lines_individually(spark):
    rng = random.Random(6)
    long_line = random_line(rng, 51)
    short_line = f" {random_line(rng, 50)} "
    texts = [
        f"a\n{long_line}\nb\n{short_line}",
        long_line,
        f"c\n{long_line}\nd\n{long_line}",
        short_line,
    ]
    result = remove_repeated_chunks(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert result.select("text", "removed_chunks").collect() == [
        (texts[0], 0),
        ("", 1),
        ("c\nd", 2),
        (short_line, 0),
    ]


def test_pipeline_drops_documents_left_blank_by_deduplication(spark):
    docs = documents(spark, enumerate(["a\nb", "\na\nb\n ", " \n", None]))
    assert collect_sorted(remove_repeated_lines(spark, docs, "").select("doc_id")) == [
        (0,),
        (2,),
        (3,),
    ]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(
        chunking,
        "line_chunks",
        lambda *args: line_chunks(*args).withColumn("hash", lit(7)),
    )
    docs = documents(spark, enumerate(["a\nb", "a\nB", "a\nb"]))
    assert collect_sorted(remove_repeated_chunks(docs).select("doc_id", "text")) == [
        (0, "a\nb"),
        (1, "a\nB"),
        (2, ""),
    ]


def test_handles_edge_cases_and_column_name_collisions(spark):
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, "a\nb"),
        (50, "a\nb"),
        (50, "c\nd"),
    ]
    docs = documents(spark, [*unchanged_rows, (None, "a\nb")])
    docs = docs.withColumns(
        dict.fromkeys(["lines", "document", "a.b", "removed_lines"], lit("own"))
    )
    result = remove_repeated_chunks(docs)
    assert collect_sorted(result.select("doc_id", "text")) == sort_rows(
        [*unchanged_rows, (None, "")]
    )
    assert set(result.select("lines", "`a.b`", "removed_lines").collect()) == {
        ("own", "own", 0),
        ("own", "own", 2),
    }
    assert remove_repeated_chunks(docs.limit(0)).isEmpty()
