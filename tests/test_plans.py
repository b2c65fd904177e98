"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from drawlake.feeds.firewall import LOG_KEYS
from drawlake.ingest.changes import flatten_changes
from drawlake.ingest.firewall import flatten_entry_lines
from drawlake.lake.scans import lake_day_range_query
from drawlake.plans import abuse, correlation, entries, launches, quality
from drawlake.session import session_settings
from drawlake.sources.tables import read_table
from tests.comparison import final_plan


@pytest.fixture(scope="module")
def small(test_data):
    return str(test_data / "sf0.001")


@pytest.mark.parametrize(
    ("table", "flatten", "documents"),
    [("entry_changes", flatten_changes, 3), ("firewall_log", flatten_entry_lines, 1)],
)
def test_ingestion_avoids_shuffles_and_python_udfs_and_parses_json_once(
    spark, test_data, table, flatten, documents
):
    plan = final_plan(
        flatten(read_table(spark, str(test_data / "sf0.1"), table)).where("day = '02'")
    )
    assert not re.search("Exchange|Python|Pandas", plan)
    assert plan.count("from_json(") == documents


@pytest.mark.parametrize(
    "job",
    [
        abuse.ip_peak_rate,
        correlation.entries_without_request,
        correlation.request_entry_match,
        entries.entry_expiry_audit,
        launches.flagged_account_wins,
        launches.launch_funnel,
        quality.cdc_chain_gaps,
    ],
)
def test_jobs_scan_each_feed_at_most_once_without_cross_joins(spark, small, job):
    plan = final_plan(job(spark, small))
    assert all(
        len(re.findall(rf"FileScan parquet \[[^\]]*\b{payload}#", plan)) <= 1
        for payload in ("data", "value")
    )
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)


def test_full_value_regexes_start_at_key_and_share_one_projection(spark, small):
    plan = final_plan(quality.log_extraction_loss(spark, small))
    (projection,) = re.findall(r"Project \[.*regexp_extract.*", plan)
    assert all(rf"(?s){key}\(" in projection for key in LOG_KEYS)


def test_top_ips_are_limited_before_shuffle(spark, small):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        final_plan(launches.top_ips_per_launch(spark, small)),
    )


def test_day_range_query_pushes_down_filter_and_parses_csv_after_file_pruning(
    spark, test_data
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(lake_day_range_query(spark, str(test_data / "sf0.01")))
    assert plan.count("regexp_extract_all(concat") == 1
    assert plan.index("regexp_extract_all(concat") < plan.index("Join")
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(object_id", plan)
