"""Generators for small market datasets that cover edge cases.

All codes, names, prices and error messages are synthetic, and the malformed lines and files
are intentional.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from heatboard.schemas import MEASURES

BENCHMARK = "0000001"
INVALID_VALUES = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -5.0)

INSTRUMENTS = [
    (BENCHMARK, "市場", 1),
    ("0042", '食品 "R&D", <第2>\\', 1),
    ("42", "～ wide", 1),
    ("a7", "𠮟 beyond the basic plane", 1),
    ("A7", "line\nbreak ", 1),
    ("", " padded", 1),
    ("～1", "Steel", 1),
    ("𠮟1", "steel", 1),
    ("twin1", "双子", 2),
    ("twin2", "双子", 2),
    ("young", "新規", 3),
    ("ended", "廃止", 3),
    ("silent", "無音", 3),
    ("steady", "Steel", 5),
    ("stray", "迷子", 99),
]
UNIVERSES = [
    (1, "<Main & co>", 11),
    (2, "Twins", 12),
    (3, None, 13),
    (4, "", 14),
    (5, "Solo", None),
]

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_STAMP = pa.timestamp("us")
_BAR_COLUMNS = {
    "code": _TEXT,
    "trade_date": pa.date32(),
    "close_price": _NUMBER,
    "volume": _ID,
}
_PRICE_FIELDS = ("open_price", "high_price", "low_price", "close_price")
_QUOTE_TYPE = pa.struct(
    {"trade_date": pa.date32(), **dict.fromkeys(_PRICE_FIELDS, _NUMBER), "volume": _ID}
)
TABLE_COLUMNS = {
    "universes": {"universe_id": _ID, "title": _TEXT, "page_id": _ID},
    "instruments": {"code": _TEXT, "sector_name": _TEXT, "universe_id": _ID},
    "daily_bars": {"bar_id": _ID, **_BAR_COLUMNS, "fetched_at": _STAMP},
    "bar_updates": {"update_id": _ID, **_BAR_COLUMNS, "fetched_at": _STAMP},
    "quote_responses": {
        "response_id": _ID,
        "ticker": _TEXT,
        "requested_at": _STAMP,
        "error_text": _TEXT,
        "bars": pa.list_(_QUOTE_TYPE),
    },
    "bar_lines": {"line_id": _ID, "file_name": _TEXT, "raw_line": _TEXT},
    "archived_records": {
        "record_id": _ID,
        "universe_id": _ID,
        "code": _TEXT,
        "sector_name": _TEXT,
        "trade_date": pa.date32(),
        **dict.fromkeys(MEASURES, _NUMBER),
        "updated_at": _STAMP,
    },
    "record_files": {
        "file_id": _ID,
        "universe_id": _ID,
        "written_at": _STAMP,
        "body": _TEXT,
    },
    "corporate_actions": {
        "action_id": _ID,
        "code": _TEXT,
        "ex_date": pa.date32(),
        "split_factor": _NUMBER,
        "announced_at": _STAMP,
    },
}


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in TABLE_COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def weekdays(start_date: date, end_date: date) -> list[date]:
    days = (start_date + timedelta(n) for n in range((end_date - start_date).days + 1))
    return [day for day in days if day.weekday() < 5]


def end_of_day_timestamp(day: date, offset_minutes: float = 0) -> datetime:
    return datetime.combine(day, time(15, 40)) + timedelta(minutes=offset_minutes)


def generate_random_market(seed: int = 5, n_codes: int = 120) -> dict[str, list[tuple]]:
    """Generate series with random lengths and gaps, using low-cardinality values to force ties.

    Updates arrive in four batches, ranging from one new trading day to more than a year.
    """
    rng = random.Random(seed)
    calendar = weekdays(date(2022, 1, 3), date(2025, 8, 29))
    days = calendar[:560]
    batch_ends = (560, 561, 564, 650, len(calendar))
    instruments = []
    bars = []
    updates = []
    records = []
    for i in range(n_codes):
        code, universe_id = str(i), rng.choice([0, 1 + i % 20, 1 + i % 20])
        name = rng.choice([code] * 9 + ["shared"]) if universe_id else code
        invalid_rate, density = rng.choice([0, 0, 0.003, 0.02]), rng.choice(
            [1, 1, 0.6, 0.2]
        )
        closes = rng.sample(
            [64.0, 96.0, 96.0, 100.0, 100.25, 128.0], rng.choice([1, 2, 6, 6])
        )
        series_start, series_end = rng.choice(
            [(0, 560), sorted(rng.sample(range(561), 2))]
        )

        def sample_value(*values, invalid_rate=invalid_rate):
            return rng.choice(INVALID_VALUES if rng.random() < invalid_rate else values)

        instruments.append((code, name, universe_id))
        for day in (
            day for day in days[series_start:series_end] if rng.random() < density
        ):
            bars.append(
                (
                    code,
                    day,
                    sample_value(*closes),
                    rng.choice([0, 0, 7]),
                    end_of_day_timestamp(day),
                )
            )
            for _ in range(rng.choice([1, 1, 1, 2]) if day > days[220] else 0):
                signed_measures = [sample_value(-1.5, 0.0, 0.25, 2.0) for _ in range(4)]
                indicators = sample_value(30.0, 50.0, 55.5, 70.0), sample_value(
                    -0.1, 0.0, 0.5, 0.8, 1.0, 1.1
                )
                timestamp = rng.choice(
                    [None, end_of_day_timestamp(day), end_of_day_timestamp(day, 30_000)]
                )
                values = (
                    sample_value(*closes),
                    *signed_measures,
                    *indicators,
                    sample_value(1.0, 1.5),
                )
                records.append((universe_id, code, name, day, *values, timestamp))
        for start, end in pairwise(batch_ends):
            new_days = calendar[start:end] if rng.random() < 0.6 else []
            corrected_days = rng.sample(calendar[:start], rng.choice([0, 0, 1, 5]))
            timestamp = end_of_day_timestamp(calendar[end - 1])
            updates += [
                (code, day, sample_value(*closes), 7, timestamp) for day in new_days
            ]
            updates += [
                (code, day, rng.choice([None, 99.0]), 7, timestamp)
                for day in corrected_days
            ]
    return {
        "universes": [(universe_id, None, 1) for universe_id in range(22)],
        "instruments": instruments,
        "daily_bars": _simulate_deliveries(rng, sorted(bars, key=lambda bar: bar[1])),
        "bar_updates": _simulate_deliveries(rng, updates),
        "archived_records": _simulate_deliveries(
            rng, sorted(records, key=lambda record: record[3])
        ),
    }


def _simulate_deliveries(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Assign IDs in arrival order, duplicate some rows and shuffle the result."""
    deliveries = [(2**40 + 3 * n, *row) for n, row in enumerate(rows)]
    deliveries += rng.sample(deliveries, len(deliveries) // 15 + 1)
    rng.shuffle(deliveries)
    return deliveries


def _generate_histories(rng: random.Random, days: list[date]) -> dict[str, list[tuple]]:
    """Generate (date, close, volume) bars per code. Prices move in steps of 0.25, so sums are exact."""

    def generate_random_walk(trade_dates: list[date]) -> list[tuple]:
        close, bars = 1000.0, []
        for day in trade_dates:
            close += rng.randint(-40, 41) / 4
            bars.append((day, close, rng.choice([0, 2**33, *range(900, 1100, 7)])))
        return bars

    def update_bars(
        code: str, span: slice, close_fn, volume_fn=lambda volume: volume
    ) -> None:
        histories[code][span] = [
            (d, close_fn(c), volume_fn(v)) for d, c, v in histories[code][span]
        ]

    histories = {
        code: generate_random_walk(days[-130:])
        for code in ("A7", "", "～1", "𠮟1", "twin1", "unlisted")
    }
    histories |= {
        BENCHMARK: generate_random_walk(days[:200] + days[203:]),
        "0042": generate_random_walk(days),
        "42": generate_random_walk([day for day in days if rng.random() < 0.55]),
        "a7": generate_random_walk(days[-400:-6]),
        "young": generate_random_walk(days[-72:]),
        "ended": generate_random_walk(days[:30]),
        "steady": generate_random_walk(days[-260:]),
        "single": generate_random_walk(days[-1:]),
    }
    histories["twin2"] = [
        (day, 2 * close, volume) for day, close, volume in histories["twin1"]
    ]
    update_bars(BENCHMARK, slice(100, 180), lambda _: 990.0)
    update_bars("steady", slice(60, 150), lambda _: 1000.25, lambda _: 0)
    update_bars("steady", slice(-16, None), lambda _: 1010.0)
    update_bars("0042", slice(300, 301), lambda close: close * 10)
    update_bars("0042", slice(420, None), lambda close: close / 2)
    update_bars("unlisted", slice(-1, None), lambda close: close * 4)
    update_bars("a7", slice(380, 381), lambda close: close, lambda _: None)
    for i, invalid_value in zip(
        (90, 91, 92, 93, 250, 300, 340), INVALID_VALUES, strict=True
    ):
        update_bars(
            "a7", slice(i, i + 1), lambda _, invalid_value=invalid_value: invalid_value
        )
    for code in ("A7", "", "～1", "𠮟1", "0042"):
        tail = histories[code][-12:]
        histories[code][-12:] = [
            (d, tail[0][1] + 9 * n, v) for n, (d, _, v) in enumerate(tail)
        ]
    return histories


def _generate_bar_versions(
    rng: random.Random, histories: dict[str, list[tuple]]
) -> list[tuple]:
    arrivals = []
    for code, bars in histories.items():
        for day, close, volume in bars:
            final_ts = end_of_day_timestamp(
                day, rng.choice([0, 0, 1.5, 3, 1440 * 9] if rng.random() < 0.2 else [0])
            )
            arrivals.append((final_ts, (code, day, close, volume, final_ts)))
            if rng.random() < 0.1:
                provisional_ts = final_ts - timedelta(minutes=rng.choice([0, 0.5, 200]))
                values = rng.choice([(close, volume), (1001.25, None), (math.nan, 5)])
                arrival_delay = timedelta(
                    hours=rng.choice([-1, 30]) if provisional_ts < final_ts else -1
                )
                arrivals.append(
                    (
                        provisional_ts + arrival_delay,
                        (code, day, *values, provisional_ts),
                    )
                )
    polled_day = histories[BENCHMARK][-2][0]
    for poll in range(len(arrivals) // 2):
        fetched_at = end_of_day_timestamp(polled_day, -1 - poll // 3 * 0.1)
        values = rng.choice([990.0, 990.0, 991.5, None]), rng.choice([7, 7, 7, None])
        arrivals.append((fetched_at, (BENCHMARK, polled_day, *values, fetched_at)))
    return [row for _, row in sorted(arrivals, key=lambda arrival: arrival[0])]


def _generate_updates(
    rng: random.Random, histories: dict[str, list[tuple]]
) -> list[tuple]:
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 4)
    third_day = date(2024, 3, 29)
    rows = [
        (code, day, 1000 + rng.randint(0, 99) / 4, 800, end_of_day_timestamp(day))
        for day in (first_day, second_day, third_day)
        for code in (BENCHMARK, "0042", "young", "A7", "brand new")
    ]
    rows += [
        ("～1", day, close / 2, volume, end_of_day_timestamp(first_day))
        for day, close, volume in histories["～1"]
    ]
    rows += [
        ("0042", histories["0042"][-100][0], None, 5, end_of_day_timestamp(second_day)),
        ("twin1", *histories["twin1"][-3], end_of_day_timestamp(second_day)),
        ("A7", first_day, 777.0, None, end_of_day_timestamp(first_day)),
        (
            "a7",
            histories["a7"][91][0],
            math.inf,
            histories["a7"][91][2],
            end_of_day_timestamp(first_day),
        ),
        ("", histories[""][-1][0], 5.0, 5, end_of_day_timestamp(first_day)),
        ("", *histories[""][-1], end_of_day_timestamp(third_day)),
        ("ended", date(2021, 1, 4), 10.0, 1, end_of_day_timestamp(third_day)),
    ]
    return rows


def _generate_responses(
    rng: random.Random, histories: dict[str, list[tuple]]
) -> list[tuple]:
    def make_quotes(code: str) -> list:
        return [
            (day, 1.0, 2.0, 0.5, close, volume)
            for day, close, volume in histories[code]
        ]

    malformed_quotes = make_quotes("a7")
    malformed_quotes[5] = None
    malformed_quotes[-9] = (
        malformed_quotes[-9][0],
        math.nan,
        *malformed_quotes[-9][2:],
    )
    malformed_quotes[-7] = (None, *malformed_quotes[-7][1:])
    shuffled_quotes = rng.sample(make_quotes("A7"), 100)
    # This timestamp falls in the daylight saving time gap of the test session's time zone.
    requested_at = datetime(2024, 3, 10, 2, 30, 59, 999)
    return [
        ("0042.T", requested_at, "timed out", None),
        ("0042.T", requested_at, None, [*make_quotes("0042"), make_quotes("0042")[-1]]),
        ("42.T", requested_at + timedelta(seconds=1), "", make_quotes("42")),
        ("42.T", requested_at, None, make_quotes("42")),
        ("a7.T", requested_at, None, malformed_quotes),
        ("A7.T", requested_at, None, shuffled_quotes),
        (".T", requested_at, None, make_quotes("")),
        ("young.T", requested_at, None, make_quotes("young")),
        ("twin1.T", requested_at, None, []),
        ("twin2.T", requested_at, None, None),
        ("ended.T", requested_at, "not found\nat line 2", []),
        ("steady.t", requested_at, None, make_quotes("steady")),
        ("unlisted.T", requested_at, None, make_quotes("unlisted")),
    ]


def _generate_lines(
    rng: random.Random, histories: dict[str, list[tuple]]
) -> list[tuple]:
    csv_lines = [
        "code,date,close,volume",
        " code\t, date ,close,volume\r",
        "",
        " \t\r",
        ",,,",
        "a,b",
        "007,2024-02-29,,",
        "007,2023-02-29,1,1",
        "007,2024-2-9,1,1",
        "007,2024-02-28T00,1,1",
        '"007",2024-02-28,-0.50,000',
        '007,2024-02-28,"1,5",3',
        "007,2024-02-28,1.,3",
        "007,2024-02-28,1e3,3",
        "007,2024-02-28,nan,3",
        "007,2024-02-28,NaN,3",
        "007,2024-02-28,１,3",
        "007,2024-02-28,1,-3",
        "007,2024-02-28,1,3\n",
        "007,2024-02-28,1,3,",
        f"007,2024-02-27,{'9' * 400},{'9' * 18}",
        f"007,2024-02-28,1,{'1' * 19}",
        "　007,2024-02-28,1,1",
    ]
    json_prefix = '{"code": "008", "date": "2024-02-28"'
    json_suffixes = [
        "}",
        "} x",
        "}{}",
        ",}",
        "",
        ', "close": "1.5"}',
        ', "close": "NaN"}',
        ', "close": true}',
        ', "close": NaN}',
        ', "close": -Infinity}',
        ', "close": 1e999}',
        ', "close": +INF}',
        ', "close": 1E+2, "volume": 0}',
        ', "volume": -0}',
        ', "volume": 1e2}',
        ', "volume": 2.0}',
        ', "volume": "2"}',
        f', "volume": {"1" * 19}}}',
        ', "code": ""}',
        ', "code": "\\u0030\\"9 "}',
        ', "code": 8}',
        ', "Code": 8, "end": 1, "x": [{"code": 1}]}',
        ', "date": "2024-02-30"}',
        ', "date": null}',
        ', "close": [1]}',
        ', "close": 01}',
    ]
    json_lines = ["", " \r", "null", "[]", f"[{json_prefix}}}]", "{}", "{'code': '8'}"]
    json_lines += [json_prefix + suffix for suffix in json_suffixes]
    for code, bars in histories.items():
        for day, close, volume in bars[-3:]:
            close, volume = rng.choice(
                [(close, volume)] * 3 + [(None, volume), (close, 1)]
            )
            csv_lines.append(f"{code},{day},{'' if close is None else close},{volume}")
            if rng.random() < 0.3:
                json_lines.append(
                    json.dumps({"code": code, "date": str(day), "close": close})
                )
    files = {
        "a.csv": csv_lines,
        "b.jsonl": json_lines,
        "c.CSV": csv_lines[-1:],
        "d.json": json_lines[-1:],
    }
    return [(name, line) for name, lines in files.items() for line in lines]


def _generate_record_versions(rng: random.Random) -> list[tuple]:
    days = weekdays(date(2021, 2, 22), date(2022, 5, 31))
    market_factor = {day: rng.gauss(0, 1) for day in days}
    # Universe ID, code, name, trade dates and beta (sensitivity to the market factor).
    members = [
        (1, BENCHMARK, "市場", days, 3),
        (1, "0042", INSTRUMENTS[1][1], days[:100] + days[150:], 3),
        (1, "42", "～ wide", [day for day in days if rng.random() < 0.8], 1.2),
        (1, "a7", "𠮟 old name", days[:200], 0),
        (1, "a7", "𠮟 new name", days[200:], 0),
        (1, "A7", "𠮟 old name", days[210:], -2),
        (1, "", " padded", days[:20], 1),
        (1, "～1", "Steel\n", days[10:-3], 1),
        (1, "𠮟1", "steel", days[-90:], None),
        (2, "twin1", "双子", days[-70:], 2),
        (2, "twin2", "双子", days[-100:-40], 2),
        (3, "0042", "市場", days[-120:-65], 1),
        (5, "steady", "Steel\n", days[-1:], 1),
        (99, "stray", "迷子", days[-30:], 1),
    ]
    arrivals = []
    for universe_id, code, name, dates, beta in members:
        close, rsi = 500.0, 50.0
        for day in dates:
            change = (
                0.1
                if beta is None
                else round(beta * market_factor[day] + rng.gauss(0, 1), 2)
            )
            close = round(close * (1 + change / 300), 1)
            rsi = round(min(max(50 + 0.85 * (rsi - 50) + rng.gauss(0, 9), 0), 100), 0)
            deviations = [round((rsi - 50) / 10 + rng.gauss(0, 1), 1) for _ in range(3)]
            pct_b = (
                round(rsi / 70 - 0.2 + rng.gauss(0, 0.2), 1)
                if day != dates[-1]
                else 1.01
            )
            values = [
                close,
                change,
                *deviations,
                rsi,
                pct_b,
                round(rng.uniform(0, 3), 1),
            ]
            if rng.random() < 0.15:
                values[rng.randrange(len(values))] = rng.choice(
                    INVALID_VALUES[:4] if beta is None else INVALID_VALUES
                )
            arrivals.append(
                (
                    day,
                    (
                        universe_id,
                        code,
                        name,
                        day,
                        *values,
                        end_of_day_timestamp(day, 0.75),
                    ),
                )
            )
            if rng.random() < 0.1:
                updated_at = rng.choice(
                    [
                        None,
                        end_of_day_timestamp(day, 0.75),
                        end_of_day_timestamp(day, -5),
                        end_of_day_timestamp(day, 50_000),
                    ]
                )
                revised_values = (
                    *values[:5],
                    rng.choice([20.0, 70.0, None]),
                    *values[6:],
                )
                trade_date = rng.choice([day] * 9 + [None])
                arrival_date = day + timedelta(rng.choice([-3, 1, 200]))
                arrivals.append(
                    (
                        arrival_date,
                        (
                            universe_id,
                            code,
                            name,
                            trade_date,
                            *revised_values,
                            updated_at,
                        ),
                    )
                )
    return [row for _, row in sorted(arrivals, key=lambda arrival: arrival[0])]
