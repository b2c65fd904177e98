"""Tests for secret scanning on held-out findings. All keys and passwords are synthetic."""

import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from drawlake.llm.secret_scan import (
    MASK,
    build_corpus_dictionary,
    list_candidates,
    scan_secrets,
    train_secret_forest,
)
from tests.comparison import final_plan
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_line


def planted(seed, num_rows):
    """Generate (doc_id, text, value, path, is_secret) rows with a candidate value embedded in each text."""
    rng, rows = random.Random(seed), []
    for doc_id in range(num_rows):
        api_key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        digest = rng.randbytes(20).hex()
        prefix, value, path, is_secret = rng.choice(
            [
                ('token = "', digest, "app/main.py", True),
                ("api_key: ", api_key, "app/main.py", True),
                ("api_key: ", api_key, "tests/keys.py", False),
                ("commit ", digest, "app/main.py", False),
                ("api_key: ", "your_secret_token_here", "app/main.py", False),
                ("", random_line(rng, 9).replace(" ", ""), None, False),
            ]
        )
        rows.append(
            (
                doc_id,
                f"é😀 {random_line(rng, 9)} {prefix}{value} {random_line(rng, 9)}",
                value,
                path,
                is_secret,
            )
        )
    return rows


def corpus(spark, rows):
    return spark.createDataFrame(
        rows,
        "doc_id long, text string, planted string, source string, is_secret boolean",
    )


@pytest.fixture(scope="module")
def findings(spark):
    docs = corpus(spark, planted(1, 500))
    return list_candidates(docs).join(docs.select("doc_id", "is_secret"), "doc_id")


@pytest.fixture(scope="module")
def forest(spark, findings):
    return train_secret_forest(
        findings, build_corpus_dictionary(corpus(spark, planted(1, 500)), 200)
    )


def test_redacts_secrets_and_preserves_non_secrets(spark, forest):
    scanned = scan_secrets(corpus(spark, planted(2, 300)), forest).collect()
    assert sum(row.n_secrets == row.is_secret for row in scanned) >= 297
    for row in scanned:
        assert [
            row.text[start - 1 :][:length] for start, length, _ in row.findings
        ] == [row.planted] * row.n_secrets
        assert row.redacted == (
            row.text.replace(row.planted, MASK) if row.n_secrets else row.text
        )


def test_padded_and_short_values_after_credential_keys_are_candidates(spark):
    prefixes = [
        "password=",
        "password:     ",
        f"PWD{' ' * 100_000}={' ' * 100_000}",
        "token:\t\t\t'",
        '"secret" : "',
    ]
    prefixes += [
        "DATABASE_ADMIN_PASSWORD=",
        'passwd := "',
        "'password' => '",
        'auth: key="',
    ]
    cases = [
        (prefix, value)
        for prefix in prefixes
        for value in ("Zx9!kq2Lw", "Zx9!kq2", "7")
    ]
    texts = [
        *(f"{prefix}{value}\n" for prefix, value in cases),
        "width =     80, key://host",
    ]
    last = {
        row.doc_id: row
        for row in list_candidates(documents(spark, enumerate(texts)))
        .orderBy("start")
        .collect()
    }
    assert [(last[n].start, last[n].candidate) for n in sorted(last)] == [
        (len(p) + 1, v) for p, v in cases
    ]
    assert all(
        re.search(r"(?i)(passw(or)?d|pwd|token|secret|key)\W+$", row.before)
        for row in last.values()
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, test_data, forest):
    docs = spark.read.parquet(str(test_data / "sf0.001" / "documents.parquet"))
    assert not re.search(
        "Python|Pandas|Arrow|UDF|Exchange", final_plan(scan_secrets(docs, forest))
    )


def test_reports_offset_of_every_secret_in_long_document(spark, forest):
    rng = random.Random(3)
    text = "".join(f'token = "{rng.randbytes(20).hex()}"\n' for _ in range(3000))
    row = scan_secrets(documents(spark, [(1, text)]), forest).first()
    assert [finding.start for finding in row.findings] == list(range(10, len(text), 51))


def test_handles_edge_case_rows_and_column_name_collisions(spark, forest):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    docs = docs.withColumns(
        dict.fromkeys(["row", "gaps", "path", "Findings"], lit("own"))
    )
    rows = scan_secrets(docs, forest).collect()
    assert [(row.redacted, row.findings, row.gaps) for row in rows] == [
        (text, [], "own") for text in EDGE_CASE_TEXTS * 2
    ]
    assert scan_secrets(docs.limit(0), forest).isEmpty()


def test_untrained_forest_reports_every_candidate(spark, findings):
    key = "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----"
    docs = documents(spark, [(1, f"key: {key} pw='hunter2!x' a=b https://example.com")])
    untrained = train_secret_forest(
        findings.limit(0), build_corpus_dictionary(docs.limit(0))
    )
    assert (
        scan_secrets(docs, untrained).first().redacted
        == f"key: {MASK} pw='{MASK}' a=b https://example.com"
    )
