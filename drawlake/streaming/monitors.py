"""Run all monitors in a single job, so each raw feed is parsed and deduplicated only once."""

from pyspark.sql import DataFrame

from drawlake.feeds.attributes import STATE_FIELDS
from drawlake.sinks.keyed import KeyedTable
from drawlake.streaming.clean import (
    deduplicate_requests,
    changes_with_revisions,
    drop_revisions,
)
from drawlake.streaming.devices import alert_on_shared_devices, track_sessions
from drawlake.streaming.entries import (
    count_statuses,
    track_entries,
    alert_on_unpaid_winners,
)
from drawlake.streaming.job import StreamJob
from drawlake.streaming.matching import match_entries
from drawlake.streaming.traffic import alert_on_bursts, measure_traffic

CHANGE_FIELDS = (*STATE_FIELDS, "checkout_id")
REQUEST_FIELDS = (
    "ip",
    "account_id",
    "device",
    "accepted",
    "refused",
    "launch_id",
    "checkout_id",
)


def start_monitors(
    job: StreamJob, change_records: DataFrame, log_records: DataFrame
) -> dict[str, KeyedTable]:
    """Start all monitors on the two raw streams, stored or live, and return their output tables by name."""
    job.relay(
        changes=changes_with_revisions(change_records, *CHANGE_FIELDS),
        requests=deduplicate_requests(log_records, *REQUEST_FIELDS),
    )
    changes = drop_revisions(job.feed("changes"))
    requests = job.feed("requests")
    return {
        "entries": track_entries(job, "changes"),
        "status_counts": count_statuses(job, "changes"),
        "unpaid_winners": alert_on_unpaid_winners(job, changes),
        "launch_traffic": measure_traffic(job, requests),
        "rate_alerts": alert_on_bursts(job, requests),
        "device_sessions": track_sessions(job, requests),
        "shared_devices": alert_on_shared_devices(job, requests),
        "request_entries": match_entries(job, requests, changes),
    }
