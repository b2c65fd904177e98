"""Tests that compare fingerprint diffs with Python set differences."""

import random

import pytest
import xxhash
from pyspark.sql.functions import concat, lit

from drawlake.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from tests.llm.samples import EDGE_CASE_TEXTS, random_paragraphs, words_of


def paragraph_digests(text):
    lines = filter(words_of, (text or "").split("\n"))
    return {
        int.from_bytes(xxhash.xxh3_64_digest(line.encode()), signed=True)
        for line in lines
    }


@pytest.fixture(scope="module")
def versions(spark):
    rng = random.Random(1)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS[:5]]
    for num_shared, num_removed, num_added in [
        (500, 0, 0),
        (500, 1, 2),
        (0, 9, 9),
        (20, 40, 0),
        (3, 700, 2000),
    ] * 3:
        common = random_paragraphs(rng, num_shared)
        old, new = (
            common * 2 + random_paragraphs(rng, num_removed),
            random_paragraphs(rng, num_added) + common,
        )
        pairs.append(("\n".join(old), "\n\n".join(new)))
    return spark.createDataFrame(pairs, "before string, after string")


def test_decoding_recovers_exact_paragraph_diff(versions):
    for before, after, result in versions.select(
        "*", compare_versions("before", "after")
    ).collect():
        old = paragraph_digests(before)
        new = paragraph_digests(after)
        difference = result.difference
        assert (difference.removed, difference.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert difference.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (result.old_fingerprint == result.new_fingerprint) == (old == new)
        assert (
            len(old ^ new)
            <= difference.cells
            <= max(2 * DEFAULT_CELLS, 6 * len(old ^ new))
        )


def test_comparisons_of_same_text_share_one_arrow_eval_node(versions, capsys):
    comparisons = compare_versions("before", "after"), compare_versions(
        "before", concat("before", "after")
    )
    combined_df = versions.select(*comparisons)
    combined_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    separate_results = [
        [row[0] for row in versions.select(comparison).collect()]
        for comparison in comparisons
    ]
    assert combined_df.collect() == list(zip(*separate_results))


def test_large_diffs_in_one_batch_map_to_correct_rows(spark):
    texts = [
        "\n".join(f"{row} {line}" for line in range((0, 3, 1000)[row % 3]))
        for row in range(300)
    ]
    pairs = spark.createDataFrame(
        zip(texts, texts[1:]), "before string, after string"
    ).coalesce(1)
    for before, after, actual in pairs.select(
        "*", compare_versions("before", "after").difference
    ).collect():
        assert (actual.removed, actual.added) == (
            sorted(paragraph_digests(before)),
            sorted(paragraph_digests(after)),
        )


def test_paragraph_requires_a_character_other_than_ascii_whitespace(spark):
    # The 0xFF bytes are synthetic test data and intentionally invalid UTF-8.
    paragraphs = [
        b"a\xff",
        *(character.encode() for character in "\x00\x1c\xa0\u2003\U0001f600"),
    ]
    df = spark.createDataFrame(
        [(b"\n".join([b" \t\v\f\r", b" \xff", *paragraphs]),)], "data binary"
    )
    actual = df.select(compare_versions(lit(None), "data").difference).first()[0]
    assert actual.added == sorted(
        int.from_bytes(xxhash.xxh3_64_digest(line), signed=True) for line in paragraphs
    )


def test_stored_fingerprints_decode_small_diffs_and_report_failure_on_large_diffs(
    versions,
):
    stored_diff = compare_fingerprints(fingerprint("before"), fingerprint("after"))
    rows = versions.select(
        stored_diff, compare_versions("before", "after").difference
    ).collect()
    for actual, full_diff in rows:
        assert actual == (
            full_diff
            if full_diff.cells == DEFAULT_CELLS
            else (False, None, None, None, DEFAULT_CELLS)
        )
    assert {actual.decoded for actual, _ in rows} == {True, False}


def test_missing_or_mismatched_fingerprints_do_not_decode(spark):
    df = spark.createDataFrame([("a", None)], "text string, nothing string")
    for other in ("nothing", fingerprint("text", 64)):
        assert (
            not df.select(compare_fingerprints(fingerprint("text"), other))
            .first()[0]
            .decoded
        )
    assert df.limit(0).select(compare_versions("text", "text")).isEmpty()
    with pytest.raises(ValueError, match="multiple of 4"):
        fingerprint("text", 30)
