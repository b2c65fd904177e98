"""Edge-case rows missing from the generated tables. All are synthetic, and many are intentionally malformed."""

import json

from tests.samples import (
    at,
    change,
    change_records,
    image,
    lake_tables,
    line,
    log_records,
    millis,
)

EDGE_CASE_TEXTS = (
    "",
    " ",
    " padded\t",
    "null",
    "#comment",
    "a,b",
    '"',
    '""',
    'say "hi", twice',
    "back\\slash",
    "ends\\",
    "ends, with\\",
    "\\\\ before, comma",
    '\\"',
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nbreaks",
    "雾\U0001f600 é",
)

INVALID_EPOCHS = ("", "-1", "1.5", "1e3", " 1", "1\n", "123456789012345", "１２")


def _shipping_json(address: str, postal_code: str = "0", phone: str = "") -> str:
    address_fields = {"address1": address, "postalCode": postal_code}
    return json.dumps({"recipient": {"phoneNumber": phone}, "address": address_fields})


def _totals_json(total: str) -> str:
    return '{"items":{"total":' + total + ',"details":{"price":1,"discount":0.99}}}'


def _edge_case_changes() -> list[str | None]:
    amounts = (
        "0.005",
        "-0.005",
        '"10.5"',
        '"1,5"',
        "1e30",
        "1e2",
        "true",
        "[1]",
        "2.675",
    )
    forwarded_chains = {
        "192.0.2.10": " , 192.0.2.10 ,,x",
        "2001:db8::1": "a,\t2001:db8::1",
        "a:b": " ",
        "::1": "x, ::1",
    }
    winner_image = image(status="WINNER")
    paid_image = image(status="WINNER", paymentStatus="PAID")
    return [
        None,
        "",
        "  ",
        "null",
        "7",
        "{}",
        f"[{change('in-list', 'k')}]",
        change("broken-inside", "k", status="x").replace('"x"', "x"),
        change("", "k"),
        change("no-key", ""),
        change("lower-case", "k", name="insert"),
        change("text-image", "k", new="gone"),
        change("list-image", "k", new=[]),
        change("empty-image", "bare", new={}),
        change(
            "odd-wrappers",
            "wrapped",
            new={
                "status": "WINNER",
                "rank": {"N": 7},
                "postpayRetry": {"BOOL": "true"},
            },
        ),
        change(
            "odd-case",
            "cased",
            new={"Status": {"S": "WINNER"}, "status": {"s": "WINNER", "NULL": None}},
        ),
        change("twice", "", status="invalid, so the id stays free"),
        change("twice", "first", status="PENDING"),
        change("twice", "second", 9, status="WINNER"),
        change("t3", "tied", name="REMOVE"),
        change("t2", "tied", name="MODIFY", new=winner_image, old=image()),
        change("t1", "tied"),
        change("r1", "returns", 0, status="PENDING"),
        change("r2", "returns", 1, "REMOVE", old=image(status="OTHER")),
        change("r3", "returns", 2, "REMOVE", new=winner_image),
        change("r4", "returns", 3, "MODIFY", status="PENDING"),
        change("r5", "returns", 86_400, status="PENDING"),
        change("just-won", "in-time", 0, new=winner_image),
        change(
            "just-paid", "in-time", 1800, "MODIFY", new=paid_image, old=winner_image
        ),
        change("also-won", "too-late", 0, new=winner_image),
        change(
            "late-paid",
            "too-late",
            1800.001,
            "MODIFY",
            new=paid_image,
            old=winner_image,
        ),
        *[
            change(
                f"busy{n}",
                "busy",
                n * 1.7,
                "MODIFY",
                old=image(),
                status=str(n // 3 % 2),
            )
            for n in range(40)
        ],
        *[
            change(
                f"text{n}",
                f"text{n}",
                id=text,
                userAgent=text,
                status=text,
                shipping=_shipping_json(text),
            )
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        *[
            change(
                f"epoch{n}", f"epoch{n}", creationTimestamp=text, ttl=text, rank=text
            )
            for n, text in enumerate(
                (*INVALID_EPOCHS, "0", millis(43_199.999), millis(43_200))
            )
        ],
        *[
            change(f"sum{n}", f"sum{n}", totals=_totals_json(text))
            for n, text in enumerate(amounts)
        ],
        *[
            change(
                ip,
                ip,
                trueClientIp=ip,
                forwardedFor=chain,
                upmId="",
                shipping=_shipping_json("ab", phone=ip),
            )
            for ip, chain in forwarded_chains.items()
        ],
        *[
            change(
                f"again{n}",
                f"again{n}",
                300 + n // 2,
                launchId="odd-launch",
                upmId="often",
                checkoutId=f"checkout{n // 2}",
                status="WINNER",
                creationTimestamp=millis(seconds),
                selectedTimestamp=millis(seconds * 90),
                reentryPermitted=n % 2 == 0,
            )
            for n, seconds in enumerate(
                (-0.001, 0, 0, 1, 2, 9.999, 10, 600, 600.001, 900, -600)
            )
        ],
        change("list-document", "listed", shipping="[]", validationSummary="null"),
        change("near1", "near1", shipping=_shipping_json("12 Émile Road \U0001f600")),
        change(
            "near2", "near2", shipping=_shipping_json("12, ÉMILE road \U0001f600 b")
        ),
    ]


def _edge_case_log_lines() -> list[str | bytes | None]:
    timestamps = (
        "2025-01-02T23:59:59-11:30",
        "2025-01-02T24:00:00Z",
        "2025-02-30T00:00:00Z",
        "2025-01-02T12:00:00",
        "2025-01-02T12:00:00.5Z",
        "2025-01-02",
        "2025-1-2",
        None,
    )
    mixed_types = [7, {"taxId": "T", "extra": 1}, [], {"taxId": "T", "type": 3}]
    invoice_lists = ([], None, {"type": "A"}, "A", [None], mixed_types)
    return [
        None,
        "",
        "junk",
        line("bytes", http_cookie="a?b").encode().replace(b"a?", b"\xff?"),
        line("first-is-browsing", 0, "a", "shared", request_method="GET"),
        line("first-is-browsing", 5, "b", "other"),
        line("unreadable-first", time="never"),
        line("unreadable-first", 1, "a"),
        line("", 2, "a"),
        line(" spaced ", 2, "", ""),
        line("lower-case", request_method="post"),
        line("longer-path", request_path="/launch/entriesX"),
        line("list-body", account="a", request_body="[1]"),
        line(
            "broken-inside",
            account="a",
            request_body='{"launchId":"odd-launch","shipping":{"x":y}}',
        ),
        line(
            "bracket", account="a", body={"launchId": "odd-launch", "locale": "a (b) c"}
        ),
        line("escaped-key", request_header='{"x\\u002duser-id":7}'),
        line(
            "dotted",
            account="a",
            body={"shipping.address": 1, "Locale": None, "totals": [], "skuId": True},
        ),
        "upstream_status(502), http_cookie(a\rb), "
        + line("tails", http_user_agent="A (B) C,\tD\n", http_cookie="c"),
        line("unclosed") + ", host(never",
        *[
            line(f"time{n}", account="a", time=timestamp)
            for n, timestamp in enumerate(timestamps)
        ],
        *[
            line(f"inv{n}", n, f"payer{n % 2}", body={"invoiceInfo": value})
            for n, value in enumerate(invoice_lists)
        ],
        line(
            "inv-again",
            7,
            "payer0",
            body={"invoiceInfo": [{"taxId": "T"}, {"taxId": ""}, 8]},
        ),
        *[
            line(f"gap{n}", s, name, "shared")
            for n, (s, name) in enumerate(zip((1800, 3601, 3601, 9000), "dcba"))
        ],
        *[
            line(
                f"burst{n}",
                3570 + 3 * n,
                "often",
                real_client_ip="192.0.2.9",
                status="429",
            )
            for n in range(25)
        ],
        *[
            line(
                f"match{n}",
                0,
                "often",
                body={"checkoutId": f"checkout{n}", "previousEntryId": previous_id},
            )
            for n, previous_id in enumerate(("again0", "again4", "text0"))
        ],
        *[
            line(
                f"far{n}",
                0,
                "flier",
                body={"geolocation": {"latitude": latitude, "longitude": longitude}},
            )
            for n, (latitude, longitude) in enumerate(
                [(90, 180), (91, 0), ("1.5", 2), (-89, -180), (-89, 180)]
            )
        ],
    ]


def _edge_case_objects() -> list[tuple[str, str, list[str | None]]]:
    partition = "launch-entries/year=2024/month=12/day=02/"
    old_partition = "launch-entries/year=2023/month=01/day=01/"
    waf_partition = "waf-entry/data/year=2024/month=12/day=02/"

    def commit(key: str, action: str = "add") -> str:
        return json.dumps({"path": f"lake://staging/{key}", "action": action})

    totals_csv = [
        "request_traceid,totals_items_total",
        "t,0.005",
        "t,0.01",
        "u,NaN",
        ",1",
    ]
    commits = [
        "v1",
        "[]",
        commit(partition + "lost.csv.gz"),
        commit("nowhere"),
        commit(partition + "orphan.csv.gz", "delete"),
    ]
    return [
        (
            "staging",
            "launch-entries/_spark_metadata/odd",
            [*commits, commit(partition + "empty.csv.gz")],
        ),
        ("staging", partition + "orphan.csv.gz", ["id", "x", "x"]),
        ("staging", partition + "empty.csv.gz", []),
        ("staging", partition + "notes.txt", ["not data"]),
        ("staging", partition, []),
        ("staging", "Launch-Entries/other.csv.gz", ["id"]),
        ("published", partition + "orphan.csv.gz", ["id", "x"]),
        (
            "published",
            partition + "lost.csv.gz",
            [" STATUS ,id,,id,flag,big", '"a\\\\","b\\"\n",c,d,TRUE,1e3', ""],
        ),
        ("published", partition + "headless.csv.gz", [None, "row,without,header"]),
        (
            "published",
            partition + "wide.csv.gz",
            ["big,whole", "9223372036854775808, -007 ," + "x," * 90],
        ),
        ("published", old_partition + "uncommitted.csv.gz", ["id", "y"]),
        ("published", waf_partition + "sums.csv.gz", totals_csv),
    ]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows keyed by table name."""
    items = [
        '{"id":"tied","status":"A"}',
        '{"id":"tied","status":7}',
        '{"id":"tied"',
        '{"id":""}',
        "[]",
        None,
    ]
    reviews = [(0, True), (0, False), (1, True), (5, None), (700, False)]
    return {
        "entry_changes": change_records(*_edge_case_changes()),
        "firewall_log": log_records(*_edge_case_log_lines()),
        "entry_export": [(10**9 + n, at(0), item) for n, item in enumerate(items)],
        "launch_calendar": [("odd-launch", None, at(0), at(600))],
        "account_reviews": [
            (10**9 + n, "often", at(seconds), is_bot)
            for n, (seconds, is_bot) in enumerate(reviews)
        ],
        "catalog_partitions": [("elsewhere/year=2020/", "retired", at(0))],
        **lake_tables(*_edge_case_objects()),
    }
