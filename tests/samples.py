"""Builders for small test input tables. All IDs, names, addresses and payloads are synthetic."""

import json
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from drawlake.feeds.attributes import TYPE_TAGS
from drawlake.sources.tables import SCHEMAS

START = datetime(2025, 1, 2, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def millis(seconds: float) -> str:
    """Return the timestamp ``seconds`` after ``START`` as a string of epoch milliseconds."""
    return str(round(at(seconds).timestamp() * 1000))


def image(**attributes) -> dict:
    """Build a DynamoDB item image using the declared type tags. The creation time defaults to ``START``."""
    return {
        name: {TYPE_TAGS[name]: value}
        for name, value in {"creationTimestamp": millis(0), **attributes}.items()
    }


def change(
    event_id, key, seconds=0.0, name="INSERT", new=None, old=None, **attributes
) -> str:
    """Build a change record's JSON payload. Except for deletes, the new image defaults to ``attributes``."""
    new = image(**attributes) if new is None and name != "REMOVE" else new
    images = {
        field: value
        for field, value in (("NewImage", new), ("OldImage", old))
        if value is not None
    }
    body = {
        "ApproximateCreationDateTime": int(millis(seconds)),
        "Keys": {"id": {"S": key}},
        **images,
    }
    return json.dumps(
        {
            "eventID": event_id,
            "eventName": name,
            "tableName": "entries",
            "dynamodb": body,
        }
    )


def line(trace_id, seconds=0, account=None, device=None, body=None, **fields) -> str:
    """Build a firewall log line for an entry request. ``fields`` add or override log keys; None omits a key."""
    log_fields = {
        "real_client_ip": "192.0.2.1",
        "status": "201",
        "request_method": "POST",
        "request_path": "/launch/entries/v3",
        "request_traceid": trace_id,
        "time": at(seconds).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "request_body": json.dumps(body or {}),
        "wxbb_info_tbl": json.dumps({"umid": device}),
        "request_header": json.dumps({"x-user-id": account}),
        **fields,
    }
    return ", ".join(
        f"{key}({value})" for key, value in log_fields.items() if value is not None
    )


def change_records(*payloads, first: int = 0) -> list[tuple]:
    """Build one ``entry_changes`` row per payload, in arrival order."""
    return [
        (n, "shard", "key", at(n / 1000), payload)
        for n, payload in enumerate(payloads, first)
    ]


def log_records(*payloads, first: int = 0) -> list[tuple]:
    """Build one ``firewall_log`` row per payload, in arrival order."""
    return [
        (n, 0, None, at(n / 1000), payload) for n, payload in enumerate(payloads, first)
    ]


def lake_tables(*objects: tuple[str, str, list[str | None]]) -> dict[str, list[tuple]]:
    """Build the inventory tables from (zone, key, records) tuples. A None record skips a record number."""
    indexed_objects = list(enumerate(objects, 10**9))
    return {
        "lake_objects": [
            (n, zone, key, len(records), START)
            for n, (zone, key, records) in indexed_objects
        ],
        "lake_records": [
            (n, record_number, text)
            for n, (_, _, records) in indexed_objects
            for record_number, text in enumerate(records)
            if text is not None
        ],
    }


def add_file(folder: Path, name: str, table: pa.Table) -> None:
    """Append a Parquet part file to the named table."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(
    folder: Path, base_dir: Path | None = None, **tables: list[tuple]
) -> str:
    """Copy any ``base_dir`` tables to ``folder``, then append the given rows. Other tables get an empty part file."""
    for file in base_dir.glob("*.parquet") if base_dir else ():
        if file.stem in (*SCHEMAS, "request_documents"):
            (folder / file.name).mkdir()
            shutil.copyfile(file, folder / file.name / "base.parquet")
    for name, schema in SCHEMAS.items():
        fields = [
            (column, _ARROW_TYPES.get(dtype, dtype))
            for column, dtype in map(str.split, schema.split(", "))
        ]
        rows = [
            {column: value for (column, _), value in zip(fields, row)}
            for row in tables.get(name, ())
        ]
        add_file(folder, name, pa.Table.from_pylist(rows, pa.schema(fields)))
    return str(folder)
