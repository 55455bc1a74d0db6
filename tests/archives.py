"""Builders for small test archives. All rows are synthetic, and some are deliberately malformed."""

import base64
import json
import os
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwater.schema import CART, EVENT_FIELDS, ORDER, VIEW

_TEXT = pa.string()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", tz="UTC")
_BRONZE_COLUMNS = {
    **dict.fromkeys(EVENT_FIELDS, _TEXT),
    "amount": pa.float64(),
    "ingested_at": _INSTANT,
}
TABLE_COLUMNS = {
    "landing_lines": {
        "file_name": _TEXT,
        "line_no": pa.int32(),
        "landed_at": _INSTANT,
        "line": _TEXT,
    },
    "log_records": {
        "sequence_number": _LONG,
        "batch_id": _LONG,
        "shard_id": _TEXT,
        "partition_key": _TEXT,
        "arrived_at": _INSTANT,
        "data": _TEXT,
    },
    "bronze_events": _BRONZE_COLUMNS,
    "bronze_stream_events": _BRONZE_COLUMNS,
    "silver_history": {**_BRONZE_COLUMNS, "event_ts": _INSTANT},
    "freshness_checks": {
        "layer": _TEXT,
        "table_name": _TEXT,
        "row_count": _LONG,
        "last_event_ts": _INSTANT,
        "checked_at": _INSTANT,
    },
}

MICROSECOND = timedelta(microseconds=1)
NON_OBJECT_LINES = (
    "5",
    "null",
    '"ping"',
    "timed out",
    '{"event_id": "cut',
    '{"event_id": "a",}',
    '{"event_id": "a"} junk',
    '{"event_id": "a"}{"event_id": "b"}',
    '{"event_id": "a"},{"event_id": "b"}',
    '{"event_id": "a"}]}',
    '{"event_id":"a"}],"items":[{"event_id":"b"}',
    '{"event_id":"x"},{"__end_of_text__":1}]} junk',
    '[{"event_id": "a"}]',
    "{'event_id': 'a'}",
    '{"amount": NaN}',
    '{"amount": 01}',
    '{"event_id": "\\q"}',
    '{"event_id": "a\t, "amount": 1}',
)
_EDGE_CASE_OBJECTS = (
    "{}",
    ' { "EVENT_ID" : "upper" , "a\\"b": [] } ',
    '{"event_id": 7, "session_id": false, "country": {"a":[1]}, "amount": "12.5"}',
    '{"event_type": ["page_view"], "amount": {"value": 3}, "discount": "2", "channel": 4}',
    '{"event_id": "é 🎁", "amount": 1e2, "discount": 2, "channel": "mail", "user_id": null}',
)
_INVALID_TIMESTAMPS = (
    None,
    "",
    "no clock",
    "2026-02-30T10:00:00Z",
    "04/05/2026 09:15",
    "123456",
)
_USERS = ("u_guest",) * 8 + (
    "",
    "u_1",
    "U_1",
    "u_1 ",
    "é",
    "é",
    "～",
    "🎁",
    "u_2",
    "u_3",
)
_PRODUCTS = ("p_1",) * 5 + (None, "", "P_1", "p_2", "p_3", "～", "🎁", *"abcdefgh")
_AMOUNTS = (
    None,
    0.0,
    -1.005,
    0.1,
    0.2,
    1.005,
    2.01,
    10.0,
    10.0,
    10.0,
    50.0,
    50.01,
    2.0,
    4999.99,
)


def sample_archive_path(scale: str) -> str:
    """Return the path of the sample archive for a scale factor: sf0.001, sf0.01 or sf0.1."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def at(text: str) -> datetime:
    """Parse `MM-DD` and an optional time as a UTC timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}").replace(tzinfo=UTC)


def event(event_id: str | None, **overrides: object) -> dict:
    """Build a valid raw page view event, with `overrides` replacing or adding fields."""
    fields = {
        "event_id": event_id,
        "event_type": VIEW,
        "event_ts": "2026-06-01T10:00:00+00:00",
        "user_id": "u_1",
        "session_id": "s_1",
        "product_id": "p_1",
        "device_type": "mobile",
        "country": "FR",
        "currency": "EUR",
    }
    return fields | overrides


def make_silver_event(event_id: str, event_ts: datetime, **overrides: object) -> dict:
    """Build a Silver row whose `ingested_at` defaults to its event time."""
    return event(event_id, event_ts=event_ts, ingested_at=event_ts) | overrides


def make_log_record(seq_num: int, payload: dict | bytes, **overrides: object) -> dict:
    payload_bytes = (
        payload if isinstance(payload, bytes) else json.dumps(payload).encode()
    )
    fields = {
        "sequence_number": seq_num,
        "batch_id": 1,
        "shard_id": "shard-0",
        "partition_key": "u_1",
        "arrived_at": at("06-12 10:00"),
        "data": base64.b64encode(payload_bytes).decode(),
    }
    return fields | overrides


def to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(TABLE_COLUMNS[table]))


def to_dataframe(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def write_archive(directory: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write an archive as Parquet. Tables missing from `tables` are written empty."""
    directory.mkdir(exist_ok=True)
    for name in TABLE_COLUMNS:
        arrow_table = to_arrow_table(name, tables.get(name, []))
        pq.write_table(
            arrow_table, directory / f"{name}.parquet", row_group_size=10_000
        )
    return str(directory)


def write_landing_file(directory: str, day: date, *lines: dict | str) -> Path:
    """Write events or raw lines to a new file in a date partition of the landing directory."""
    text = "".join(
        f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
    )
    temp_path = _hidden_temp_path(Path(directory, f"date={day}"))
    temp_path.write_text(text, encoding="utf-8")
    return _publish_file(temp_path, "json")


def write_stream_file(directory: str, table: str, rows: Sequence[dict]) -> Path:
    """Write rows of `table` to a new Parquet file in a streaming source directory."""
    temp_path = _hidden_temp_path(Path(directory))
    pq.write_table(to_arrow_table(table, rows), temp_path)
    return _publish_file(temp_path, "parquet")


def _hidden_temp_path(directory: Path) -> Path:
    """Return a dot-prefixed path, so Spark ignores the file while it is being written."""
    directory.mkdir(parents=True, exist_ok=True)
    return directory / f".{uuid4().hex}"


def _publish_file(temp_path: Path, extension: str) -> Path:
    return temp_path.rename(temp_path.with_name(f"{temp_path.name[1:]}.{extension}"))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, hot keys, and timestamps on and around every boundary."""
    rng = Random(seed)
    return {
        "landing_lines": _random_landing_lines(rng),
        "log_records": _random_log_records(rng),
        "bronze_events": [_random_bronze_row(rng) for _ in range(500)],
        "bronze_stream_events": [_random_bronze_row(rng) for _ in range(150)] * 2,
        "silver_history": _random_silver_rows(rng),
        "freshness_checks": _random_freshness_checks(rng),
    }


def _random_event_fields(rng: Random, event_id: str | None) -> dict:
    return {
        "event_id": event_id,
        "event_type": rng.choice((VIEW, CART, ORDER)),
        "user_id": rng.choice(_USERS),
        "session_id": rng.choice(
            (None, "", "s_1", "s_1", "s_1", f"s_{rng.randrange(40)}")
        ),
        "product_id": rng.choice(_PRODUCTS),
        "order_id": rng.choice((None, "", f"o_{rng.randrange(150)}")),
        "device_type": rng.choice(
            ("mobile", "mobile", "mobile", "tablet", "Mobile", "", None)
        ),
        "country": rng.choice(("FR", "FR", "FR", "DE", "fr", "", None)),
        "amount": rng.choice(_AMOUNTS),
        "currency": rng.choice(("EUR", "EUR", "eur", None)),
    }


def _random_timestamp(rng: Random, start: datetime, days: Sequence[int]) -> datetime:
    minutes = rng.choice((0, 0, 0, 1, 10, 30, 50, 60, 70, 100, 110, 360))
    jitter = rng.choice((0, 0, 0, -1, 1)) * MICROSECOND
    return start + timedelta(days=rng.choice(days), minutes=minutes) + jitter


def _random_delay(rng: Random) -> timedelta:
    delay = timedelta(hours=rng.choice((0, 0, 0, 1, 1, 24, 24, 72)))
    return delay - rng.choice((0, 0, 1)) * MICROSECOND


def _random_raw_event(rng: Random, event_ts: datetime) -> dict:
    timestamp_variants = (
        event_ts.isoformat(),
        event_ts.isoformat(),
        event_ts.astimezone(timezone(timedelta(hours=-3.5))).isoformat(),
        f" {event_ts:%Y-%m-%d %H:%M:%S} ",
        f"{event_ts:%Y-%m-%dT%H:%M:%S}Z",
        f"{event_ts:%Y-%m-%d}",
        rng.choice(
            (*_INVALID_TIMESTAMPS, "2036-01-01T00:00:00Z", "1970-01-01T00:00:01Z")
        ),
    )
    ids = [f"e_{rng.randrange(300)}"] * 6 + ["e_0", None, ""]
    raw_event = _random_event_fields(rng, rng.choice(ids)) | {
        "event_ts": rng.choice(timestamp_variants)
    }
    invalid_overrides = (
        {"event_type": " page_view"},
        {"event_type": None},
        {"user_id": None},
    )
    return raw_event | (rng.choice(invalid_overrides) if rng.random() < 0.2 else {})


def _random_bronze_row(rng: Random) -> dict:
    event_ts = _random_timestamp(rng, at("05-18"), range(14))
    return _random_raw_event(rng, event_ts) | {
        "ingested_at": event_ts + _random_delay(rng)
    }


def _random_silver_rows(rng: Random) -> list[dict]:
    def make_row(
        days: Sequence[int] = (0, 0, 0, 1, 7, 29, 30, 36, 50, 57, 63), **overrides
    ) -> dict:
        event_ts = overrides.get("event_ts") or _random_timestamp(
            rng, at("03-01"), days
        )
        timestamps = {
            "event_ts": event_ts,
            "ingested_at": event_ts + _random_delay(rng),
        }
        return _random_event_fields(rng, None) | timestamps | overrides

    rows = [make_row() for _ in range(1200)]
    rows += [make_row(event_type=rng.choice(("", "wishlist_add"))) for _ in range(40)]
    rows.append(
        make_row(
            days=[0], event_type="wishlist_add", user_id="wisher", product_id="p_1"
        )
    )
    rows += [make_row(user_id=f"once_{i % 25}", session_id=None) for i in range(60)]
    rows.append(
        make_row(
            event_ts=datetime(1970, 1, 1, tzinfo=UTC) - MICROSECOND,
            ingested_at=at("03-02"),
        )
    )
    user_chain = rng.sample(range(30), 30)
    for link in range(len(user_chain) - 1):
        rows += [
            make_row(user_id=f"c_{n}", session_id=f"link_{link}")
            for n in user_chain[link : link + 2]
        ]
    for bot_id in range(3):
        products = [*rng.sample([f"p_{i}" for i in range(90)], 70), *"abc"]
        bot_fields = {
            "user_id": f"bot_{bot_id}",
            "session_id": "crawl",
            "event_type": VIEW,
        }
        rows += [
            make_row(days=[3], product_id=product, **bot_fields) for product in products
        ]
    rng.shuffle(rows)
    return [row | {"event_id": f"e_{i + 150}"} for i, row in enumerate(rows)]


def _random_landing_line(rng: Random, event_ts: datetime) -> str:
    if rng.random() < 0.25:
        return rng.choice(("", " \t ", *NON_OBJECT_LINES, *_EDGE_CASE_OBJECTS))
    raw_event = _random_raw_event(rng, event_ts)
    return json.dumps(
        {name: value for name, value in raw_event.items() if rng.random() < 0.97}
    )


def _random_landing_lines(rng: Random) -> list[dict]:
    files: list[list[str]] = []
    rows = []
    for file_index in range(40):
        landed_at = _random_timestamp(rng, at("06-01"), (0, 5, 7, 13, 14))
        lines = [
            _random_landing_line(rng, landed_at)
            for _ in range(rng.choice((1, 2, 2, 60)))
        ]
        if files and rng.random() < 0.4:
            lines = rng.choice(files)[:: rng.choice((1, 1, -1))]
        files.append(lines)
        stride = rng.choice((1, 2))
        rows += [
            {
                "file_name": f"{file_index}.json",
                "line_no": n * stride,
                "landed_at": landed_at,
            }
            | {"line": line}
            for n, line in enumerate(lines, start=1)
        ]
    return rows


def _random_log_records(rng: Random) -> list[dict]:
    rows = []
    for i in range(400):
        arrived_at = _random_timestamp(rng, at("06-12"), range(3))
        text = _random_landing_line(rng, arrived_at - _random_delay(rng))
        payloads = [text.encode()] * 8 + [
            text.replace('", "', '",\r\n"').encode(),
            b"\xff{}" * 99,
        ]
        record = make_log_record(
            i % 350,
            rng.choice(payloads),
            batch_id=i // 20,
            shard_id=rng.choice(("shard-0", "shard-1")),
            partition_key=rng.choice(_USERS),
            arrived_at=arrived_at,
        )
        data = record["data"]
        base64_variants = [data] * 9 + [
            data.rstrip("="),
            f"{data[:8]} {data[8:]}\n",
            f"!{data}",
            "e",
        ]
        rows.append(record | {"data": rng.choice(base64_variants)})
    return rows + [
        record | {"batch_id": record["batch_id"] + 100} for record in rows[:60]
    ]


def _random_freshness_checks(rng: Random) -> list[dict]:
    rows = []
    for table, n_days in (("busy", 150), ("", 10), ("Busy", 10), ("new", 1)):
        for day in range(n_days):
            checked_at = _random_timestamp(rng, at("02-02"), [day])
            hours = rng.choice((-1, 1, 336, 720, 720, 900))
            seconds = rng.choice((0, 17, 18))
            age = timedelta(
                hours=hours, seconds=seconds, microseconds=rng.choice((0, 500_000))
            )
            check = {
                "layer": "Bronze",
                "table_name": table,
                "row_count": rng.randrange(100),
                "last_event_ts": checked_at - age if rng.random() < 0.85 else None,
                "checked_at": checked_at,
            }
            rows += [check] * rng.choice((1, 1, 2))
    return rows
