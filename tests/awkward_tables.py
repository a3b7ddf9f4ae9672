"""Test tables for a small sensor network, covering every edge case the library supports.

All data is synthetic, including the corrupted text.
"""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import INF, NAN, make_arrow_table

MINUTE = timedelta(minutes=1)
# DST starts the following night in the test session's time zone, skipping from 02:00 to 03:00.
DST_EVE = datetime(2025, 3, 29, 21, 7)

EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, event_type string, value double"

_SITES = [
    ("P1", "D1", "road", 0.0, 0.0, None),
    ("P2", "D1", "park", 300.0, -400.0, None),
    ("P3-Cañada", None, "club", 600.0, -800.0, None),
    ("p1", "UNKNOWN", "ALL", -500.0001, 0.0, None),
    ("fast", "D2", "plain", 0.0, 0.0, None),
    ("slow", "D2", "Road", NAN, 0.0, None),
    ("stuck", "D2", "road", -1.0, 1.0, None),
    ("old", "D3", None, INF, INF, None),
    ("dead", "D3", "park", 1e300, None, None),
    ("unused", "D3", "road", 1e300, -1e300, None),
]
_AREA_SETTINGS = [
    ("road", 30.0, 110.0, 30.0, 125.0, "nan", 20, 2.0, 3, 55.0, 50.0),
    ("park", 15.0, 70.0, 15.0, 75.0, "CLIP", 10, 1.5, 2, NAN, 52.0),
    ("club", None, 115.0, None, None, "other", 4, 0.5, 1, 54.0, None),
    ("plain", None, None, None, None, None, None, None, None, 53.0, 53.0),
]
_EDGE_CASE_LEVELS = [None, NAN, INF, -INF, 19.9, 20.0, 110.0, 110.1, 120.0, 120.1]
_EDGE_CASE_FLAGS = [
    None,
    "",
    "MISSING",
    "missing",
    " MISSING",
    "MISSINGS",
    "outlier",
    'a "b", c',
]
_EDGE_CASE_TIME_STRINGS = [
    *(
        None,
        "",
        "NA",
        "junk",
        "2025-02-30 00:00:00",
        "2025-03-30 24:00:00",
        "30/03/2025 01:00",
    ),
    *(
        "2025-03-30",
        "2025-03-30T02:30",
        " 2025-03-30 02:31:00.5 ",
        "2025-03-30 02:32:00+02:00",
    ),
    *("2025-03-30 02:33:00.1234567", "2025-03-30 02:34:60", "0000-01-01 00:00:00"),
]
_EDGE_CASE_NUMBER_STRINGS = [
    *(
        None,
        "",
        "n/a",
        "NaN",
        "55d",
        "55,3",
        "５４.２",
        "5 5",
        "0x37",
        ".",
        "1e",
        "55 dB",
    ),
    *(" +55.5 ", "5.5e1", "55.", ".55E+2", "-inf", "Infinity", "1e400"),
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all edge-case tables to ``output_dir`` as Parquet files."""
    rng = random.Random(7)
    readings = _generate_readings(rng)
    text_rows = _generate_text_rows(readings, rng)
    tables = {
        "readings": readings,
        "csv_rows": text_rows,
        "logger_files": _generate_logger_files(text_rows),
        "corrections": _generate_corrections(readings, rng),
        "sound_labels": _generate_labels(readings, rng),
        "sites": _SITES,
        "area_settings": _AREA_SETTINGS,
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, name), output_dir / f"{name}.parquet")
    pq.write_table(
        make_arrow_table(_generate_external_signal(rng), EVENTS_SCHEMA),
        output_dir / "events.parquet",
    )


def _generate_levels(rng: random.Random, decimals: int) -> Iterator[float]:
    """Yield a noisy sine wave with a ramp of two to six rows every 23 rows."""
    for index in itertools.count():
        burst, position = divmod(index, 23)
        ramp_db = 7 + 6 * (position - 17) if 17 <= position < 19 + burst % 5 else 0
        yield round(
            52 + 3 * math.sin(index / 229) + rng.gauss(0, 0.4) + ramp_db, decimals
        )


def _generate_measurements(
    rng: random.Random,
) -> Iterator[tuple[str, datetime, float | None]]:
    start = DST_EVE
    schedules = [
        ("P1", start, MINUTE, 1700, 1),
        ("P1", start + timedelta(days=3), MINUTE, 300, 1),
        ("P1", start + timedelta(days=9), MINUTE, 300, 1),
        ("P2", start + timedelta(seconds=30.25), MINUTE, 500, 12),
        ("P3-Cañada", start + 2 * MINUTE, MINUTE, 300, 1),
        ("p1", start, MINUTE, 60, 1),
        ("P1 ", start, MINUTE, 1, 1),
        ("fast", start, timedelta(seconds=7.5), 900, 1),
        ("slow", datetime(2024, 12, 31, 20), 5 * MINUTE, 200, 1),
        ("slow", datetime(2024, 11, 20, 20), MINUTE, 1, 1),
        ("old", datetime(1969, 12, 31, 22, 0, 59, 999_999), MINUTE, 260, 1),
        ("off step", start - timedelta(seconds=20), MINUTE, 1, 1),
        ("off step", start, MINUTE, 40, 1),
    ]
    for site, first_ts, step, count, decimals in schedules:
        for index, level in zip(range(count), _generate_levels(rng, decimals)):
            if not 90 <= index % 100 < 91 + index // 100 % 8:
                yield site, first_ts + index * step, level
    for index in range(120):
        yield "stuck", start + index * MINUTE, (
            50.3 if index < 100 else 61.7 + index // 9
        )
        yield "dead", start + index * MINUTE, None


def _generate_readings(rng: random.Random) -> list[tuple]:
    def maybe_inject(edge_cases: list, default: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.015 else default

    rows, ids = [], itertools.count(-50)
    for site, ts, level in _generate_measurements(rng):
        for _ in range(maybe_inject([2, 3], 1)):
            delay = timedelta(
                seconds=maybe_inject(
                    [-5, 0, 7200, 7200.000001, 200_000], rng.uniform(0, 200)
                )
            )
            received_at = maybe_inject([DST_EVE + timedelta(days=1)], ts + delay)
            levels = maybe_inject(_EDGE_CASE_LEVELS, level), maybe_inject(
                _EDGE_CASE_LEVELS, level and level + 4
            )
            key = maybe_inject([None], ts), maybe_inject([None], site)
            rows += [
                (
                    next(ids),
                    *key,
                    *levels,
                    maybe_inject(_EDGE_CASE_FLAGS, "OK"),
                    received_at,
                )
            ] * maybe_inject([2], 1)
    rows += [rows[40]] * 150
    rng.shuffle(rows)
    return rows


def _generate_text_rows(readings: list[tuple], rng: random.Random) -> list[tuple]:
    def format_field(value: object, edge_cases: list) -> str | None:
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.02 or value is None
            else str(value)
        )

    edge_case_sites = [
        None,
        "",
        "null",
        "NA ",
        "#P1",
        'P"1", patio',
        "P\\1",
        "two\nlines",
    ]
    return [
        (
            row_id * 7,
            format_field(ts, _EDGE_CASE_TIME_STRINGS if site == "P1" else ["junk"]),
            format_field(site, edge_case_sites if site == "P2" else [None]),
            format_field(level, _EDGE_CASE_NUMBER_STRINGS),
            format_field(max_level, _EDGE_CASE_NUMBER_STRINGS),
            format_field(flag, ["None", " padded ", "ends\\", '""']),
        )
        for row_id, (_, ts, site, level, max_level, flag, _) in enumerate(readings)
    ]


def _generate_logger_files(text_rows: list[tuple]) -> list[tuple]:
    header = "timestamp,site,LAeq_dB,LAmax_dB,quality_flag"
    lines = [",".join(field or "" for field in row[1:]) for row in text_rows[:600]]
    ts = "2025-03-30 02:30:00"
    csv_texts = [
        "\n".join([header, *lines[:400], "", header, f"{ts},P1,5"]),
        "\ufeff" + "\r\n".join([header, *lines[300:]]) + "\r\n",
        f'site,x,"LAmax_dB",timestamp,LAeq_dB,site\n"a,""b""",1,60,{ts},50,c\n"open,1,2\n , ,\n',
        f"timestamp,site,LAeq_dB,LAmax_dB\n{ts},P1,50,55\n{ts},P1,51,55,\n{ts},P1,52,55\r",
        f"timestamp,site,laeq_db,LAmax_dB\n{ts},P1,50,55",
        f"\n{header}\n{ts},P1,50,55,OK",
        *(header, "\ufeff", "", None),
    ]
    upload_times = [
        DST_EVE - timedelta(days=file_id // 2) for file_id in range(len(csv_texts))
    ]
    return [
        (file_id, "card/ä, b.csv", upload_times[file_id], text)
        for file_id, text in enumerate(csv_texts)
    ]


def _generate_corrections(readings: list[tuple], rng: random.Random) -> list[tuple]:
    target_keys = [row[1:3] for row in rng.sample(readings, 150)]
    target_keys += target_keys[:30]
    target_keys += [(DST_EVE - timedelta(seconds=20), "off step")] * 4
    target_keys += [(DST_EVE - timedelta(seconds=1), "p1"), (DST_EVE, "new")]
    rows = []
    for correction_id, (ts, site) in enumerate(target_keys):
        is_delete = site == "off step" or (
            site in ("P1", "P2") and correction_id % 3 == 0
        )
        values = (
            rng.choice([58.5, 71.0, *_EDGE_CASE_LEVELS]),
            80.0,
            rng.choice(["OK", *_EDGE_CASE_FLAGS]),
        )
        rows.append(
            (
                correction_id,
                ts,
                site,
                *values,
                is_delete,
                datetime(2025, 5, rng.randint(1, 3)),
            )
        )
    return rows + rows[:10]


def _generate_labels(readings: list[tuple], rng: random.Random) -> list[tuple]:
    sampled_keys = [
        row[1:3] for row in rng.sample(readings, 200) if None not in row[1:3]
    ]
    durations = [
        None,
        -2 * MINUTE,
        0 * MINUTE,
        3 * MINUTE,
        6 * MINUTE,
        timedelta(days=400),
    ]
    labels = []
    for start, site in [*sampled_keys, (DST_EVE, "unused")]:
        duration = rng.choice(durations)
        end = None if duration is None else start + duration
        labels.append(
            (
                site,
                start,
                end,
                rng.choice(["truck", "Truck", "siren", None]),
                "L1",
                None,
            )
        )
    return [(label_id, *label) for label_id, label in enumerate(labels + labels[:20])]


def _generate_external_signal(rng: random.Random) -> list[tuple]:
    rows = []
    for index, level in zip(range(900), _generate_levels(rng, 6)):
        value = (
            rng.choice([None, NAN, INF, 1e12])
            if index % 97 == 96
            else level * 1000 - 60_000
        )
        event_type = None if index % 211 == 210 else "load" if index < 600 else "Load"
        rows.append((index // 2, DST_EVE + index // 2 * 3 * MINUTE, event_type, value))
    return [*rows, *rows[100:130], (0, None, "load", 1.0)]
