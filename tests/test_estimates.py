"""Tests that estimates stay within their error bounds, including on inputs too large for sketches to be exact."""

import math
from datetime import timedelta
from itertools import combinations

import pytest

from drawlake.plans import estimates
from tests.comparison import collect_sorted, sql_rows
from tests.samples import at, change, change_records, log_records, write_tables


def test_distinct_visitors(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """-- uses: requests
        SELECT day, kind, count(value), list_distinct(list(value))
        FROM (SELECT requested_at::DATE AS day, ip, device, account_id AS account FROM requests)
        UNPIVOT INCLUDE NULLS (value FOR kind IN (ip, device, account))
        GROUP BY ALL ORDER BY 1, 2""",
    )
    actual = collect_sorted(estimates.approx_distinct_visitors(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    for (day, kind, _, day_values), (*_, day_estimate, week_estimate) in zip(
        exact, actual
    ):
        week_values = {
            v
            for d, k, _, values in exact
            if k == kind and day - timedelta(6) <= d <= day
            for v in values
        }
        assert day_estimate == pytest.approx(
            len(day_values), rel=0.05, abs=2 if day_values else 0
        )
        assert week_estimate == pytest.approx(
            len(week_values), rel=0.05, abs=2 if week_values else 0
        )


def test_heavy_hitters_when_distinct_ips_exceed_sketch_capacity(spark, tmp_path):
    exact_counts = {"gateway": 10_000, "just-heavy": 300, "just-light": 149}
    ips = [ip for ip, count in exact_counts.items() for _ in range(count)]
    ips += [f"single{n}" for n in range(30_000 - len(ips))]
    payloads = [f"real_client_ip({ips[n * 7919 % 30_000]})" for n in range(30_000)]
    data_dir = write_tables(
        tmp_path, firewall_log=log_records(*payloads, "real_client_ip()", None, "junk")
    )
    actual = collect_sorted(estimates.approx_heavy_ips(spark, data_dir))
    assert [(ip, total) for _, ip, total, _ in actual] == [
        ("gateway", 30_000),
        ("just-heavy", 30_000),
    ]
    assert all(abs(estimate - exact_counts[ip]) <= 150 for _, ip, _, estimate in actual)


def test_delivery_lag(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """-- uses: changes, requests
        SELECT feed, arrived_at::DATE, list_sort(list(floor((epoch_us(arrived_at) - epoch_us(happened_at)) / 1000)))
        FROM (
            SELECT 'changes' AS feed, arrived_at, changed_at AS happened_at FROM changes
            UNION ALL SELECT 'requests', arrived_at, requested_at FROM requests
        )
        GROUP BY ALL ORDER BY 1, 2""",
    )
    actual = collect_sorted(estimates.approx_delivery_lag(spark, data_dir))
    assert [(*row[:3], row[-1]) for row in actual] == [
        (feed, day, len(lags), lags[-1]) for feed, day, lags in exact
    ]
    for row, (*_, lags) in zip(actual, exact):
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:6]):
            min_rank = max(math.floor((quantile - 0.005) * len(lags)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(lags)) + 1, len(lags))
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def test_launch_overlap(spark, tmp_path):
    audiences = {
        "a": range(90_000),
        "b": range(60_000, 150_000),
        "c": range(-3, 5),
        "d": [""],
    }
    entries = [
        (launch, str(account))
        for launch, accounts in audiences.items()
        for account in accounts
    ]
    entries += [("c", "0"), ("c", None), ("unlisted", "1"), ("quiet", None)]
    payloads = [
        change(str(n), str(n), launchId=launch, upmId=account)
        for n, (launch, account) in enumerate(entries)
    ]
    calendar = [(launch, None, at(0), at(1)) for launch in (*audiences, "quiet")]
    data_dir = write_tables(
        tmp_path, entry_changes=change_records(*payloads), launch_calendar=calendar
    )
    actual = collect_sorted(estimates.approx_launch_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(audiences, 2))
    for a, b, union_estimate, intersection_estimate in actual:
        union = {*audiences[a], *audiences[b]}
        intersection = {*audiences[a]} & {*audiences[b]}
        assert abs(union_estimate - len(union)) <= 0.05 * len(union)
        assert abs(intersection_estimate - len(intersection)) <= 0.015 * len(union)
