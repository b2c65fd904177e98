"""Test the rate limit backtest against a sequential reference implementation."""

import random
from collections import defaultdict

from drawlake.plans.limits import CANDIDATE_LIMITS, rate_limit_backtest, with_blocked
from tests.comparison import collect_sorted, sql_rows


def reference_rate_limit(requests, limit):
    allowed_times = defaultdict(list)
    blocked_ids = set()
    for second, trace_id, ip, *_ in sorted(requests):
        if (
            ip is not None
            and sum(time > second - 60 for time in allowed_times[ip]) >= limit
        ):
            blocked_ids.add(trace_id)
        else:
            allowed_times[ip].append(second)
    return blocked_ids


def test_blocked_requests_do_not_count_toward_limit(spark):
    rng = random.Random(5)
    seconds = [*range(200), *[0, 59, 60, 500, 559, 560] * 30]
    requests = [
        (rng.choice(seconds), f"t{n}", rng.choice(["gate"] * 8 + ["home", None]))
        for n in range(600)
    ]
    result_df = with_blocked(
        spark.createDataFrame(requests, "second long, trace_id string, ip string"),
        (3, 40),
        60,
    )
    expected = [
        (limit, trace_id)
        for limit in (3, 40)
        for trace_id in sorted(reference_rate_limit(requests, limit))
    ]
    assert (
        collect_sorted(result_df.filter("blocked").select("max_requests", "trace_id"))
        == expected
    )


def test_backtest_counts_requests_and_accounts_by_verdict(spark, data_dir):
    requests = sql_rows(
        data_dir,
        """-- uses: requests, verdicts
        SELECT
            epoch(requested_at), trace_id, ip, account_id,
            CASE WHEN is_bot THEN 'bot' WHEN NOT is_bot THEN 'human' ELSE 'unreviewed' END
        FROM requests LEFT JOIN verdicts USING (account_id) WHERE is_entry""",
    )
    expected = []
    for limit in CANDIDATE_LIMITS:
        blocked_ids = reference_rate_limit(requests, limit)
        for verdict in sorted({row[4] for row in requests}):
            sent = {
                trace_id: account
                for _, trace_id, _, account, row_verdict in requests
                if row_verdict == verdict
            }
            blocked = [
                account for trace_id, account in sent.items() if trace_id in blocked_ids
            ]
            expected.append(
                (
                    limit,
                    verdict,
                    len(sent),
                    len(blocked),
                    len({*sent.values()} - {None}),
                    len({*blocked} - {None}),
                )
            )
    assert collect_sorted(rate_limit_backtest(spark, data_dir)) == expected
