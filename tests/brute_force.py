"""Plain Python reference checks for jobs that have no equivalent SQL statement.

Each check takes a job's output rows and its input directory, and raises if the rows are incorrect.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from itertools import combinations
from xml.etree import ElementTree

import numpy as np
from heatboard.operators.figures import PLOT_HEIGHT
from heatboard.operators.pages import NOTICES
from heatboard.schemas import INDICATORS, MEASURES, RECORD_KEY
from heatboard.statements import has_statement
from tests.compare import assert_same_rows, is_close, run_sql, run_statement

Rows = list[dict]
CHECKS: dict[str, Callable[[Rows, str], None]] = {}


def check_job(job_name: str, rows: Rows, data_dir: str) -> None:
    """Validate a job's output against its SQL statement, falling back to its registered check."""
    if has_statement(job_name):
        assert_same_rows(rows, run_statement(job_name, data_dir))
    else:
        CHECKS[job_name](rows, data_dir)


def check(function):
    CHECKS[function.__name__] = function
    return function


def group_rows(rows: Iterable[dict], *key_columns: str) -> dict[tuple, Rows]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return dict(groups)


def select_fields(row: dict, *names: str) -> dict:
    return {name: row.get(name) for name in names}


def load_sorted_series(
    name: str, data_dir: str, *key_columns: str
) -> dict[tuple, Rows]:
    return group_rows(
        sorted(run_statement(name, data_dir), key=lambda row: row["trade_date"]),
        *key_columns,
    )


def finite_or_none(value) -> float | None:
    number = math.nan if value is None else float(str(value))
    return number if math.isfinite(number) else None


def parse_datetime_strict(text, pattern: str) -> datetime:
    parsed = datetime.strptime(text, pattern)
    if text not in (parsed.date().isoformat(), parsed.isoformat(" ", "minutes")):
        raise ValueError(text)
    return parsed


def is_overheated(record: dict) -> bool:
    return (record["rsi"] or 0) >= 70 or (record["pct_b"] or 0) > 1


def is_undervalued(record: dict) -> bool:
    is_oversold = (record["rsi"] is not None and record["rsi"] <= 30) or (
        record["pct_b"] or 0
    ) < 0
    return is_oversold and not is_overheated(record)


def get_latest_versions(
    records: Iterable[dict], key_columns: tuple, *tie_breakers: str
) -> Rows:
    def sort_key(record: dict) -> tuple:
        return record["updated_at"] or datetime.max, *(
            record[name] for name in tie_breakers
        )

    return [
        max(versions, key=sort_key)
        for versions in group_rows(records, *key_columns).values()
    ]


def read_json_line(line: str) -> dict:
    null_row = dict.fromkeys(("code", "trade_date", "close_price", "volume"))
    try:
        bar = json.loads(line)
        code, day, close, volume = (
            bar.get(key) for key in ("code", "date", "close", "volume")
        )
    except (ValueError, AttributeError):
        return null_row | {"problem": "malformed"}
    if not (isinstance(code, str) and code):
        return null_row | {"problem": "code"}
    try:
        day = parse_datetime_strict(day, "%Y-%m-%d").date()
    except (ValueError, TypeError):
        return null_row | {"problem": "date"}
    if close is not None and type(close) not in (int, float):
        return null_row | {"problem": "close"}
    raw_volume = json.loads(line, parse_int=str).get("volume")
    if volume is not None and not (
        type(volume) is int and re.fullmatch(r"\d{1,18}", raw_volume)
    ):
        return null_row | {"problem": "volume"}
    return dict(
        zip(null_row, (code, day, finite_or_none(close), volume), strict=True)
    ) | {"problem": None}


def load_json_lines(data_dir: str) -> Rows:
    return [
        {"line_id": line["line_id"]} | read_json_line(line["raw_line"])
        for line in run_sql("FROM bar_lines", data_dir)
        if line["file_name"].endswith(".jsonl") and line["raw_line"].strip(" \t\r")
    ]


@check
def ingest_json_bars(rows: Rows, data_dir: str) -> None:
    assert_same_rows(rows, load_json_lines(data_dir))


@check
def feed_reconciliation(rows: Rows, data_dir: str) -> None:
    lines = load_json_lines(data_dir) + run_statement("ingest_csv_bars", data_dir)
    valid_lines = sorted(
        (line for line in lines if not line["problem"]),
        key=lambda line: line["line_id"],
    )
    backup = {(line["code"], line["trade_date"]): line for line in valid_lines}
    days = {day for _, day in backup}
    bars = run_statement("current_bars", data_dir)
    main = {
        (bar["code"], bar["trade_date"]): bar
        for bar in bars
        if bar["trade_date"] in days
    }
    expected = []
    for code, day in main.keys() | backup.keys():
        main_bar = main.get((code, day), {})
        backup_bar = backup.get((code, day), {})
        closes = {
            "main_close": main_bar.get("close_price"),
            "backup_close": backup_bar.get("close_price"),
        }
        volumes = {
            "main_volume": main_bar.get("volume"),
            "backup_volume": backup_bar.get("volume"),
        }
        issue_flags = {
            "only_main": not backup_bar,
            "only_backup": not main_bar,
            "close": len(set(closes.values())) > 1,
            "volume": len(set(volumes.values())) > 1,
        }
        if issue := next(filter(issue_flags.get, issue_flags), None):
            expected.append(
                {"code": code, "trade_date": day, "issue": issue} | closes | volumes
            )
    assert_same_rows(rows, expected)


def summarise_file(records: Rows) -> dict:
    deduplicated = get_latest_versions(records, ("code", "trade_date"), "record_no")
    closes = {
        (record["sector_name"], record["trade_date"]): record["close_price"]
        for record in deduplicated
    }
    if len(closes) < len(deduplicated) or not deduplicated:
        return {"state": "name_clash" if deduplicated else "no_data"}
    axis_dates = sorted({day for _, day in closes})[-300:]
    latest_records = [
        max(series, key=lambda record: record["trade_date"])
        for series in group_rows(deduplicated, "code").values()
    ]
    indexes = {}
    for record in filter(is_overheated, latest_records):
        first, last = (
            closes.get((record["sector_name"], day))
            for day in (axis_dates[0], axis_dates[-1])
        )
        has_prices = first and last is not None
        indexes[record["code"]] = (
            float(np.round(last / first * 100, 2)) if has_prices else None
        )
    top_codes = sorted(
        indexes, key=lambda code: (indexes[code] is None, -(indexes[code] or 0), code)
    )[:3]
    n_undervalued = sum(map(is_undervalued, latest_records))
    return {
        "state": "ok",
        "report_date": axis_dates[-1],
        "n_overheated": len(indexes),
        "n_undervalued": n_undervalued,
        "n_normal": len(latest_records) - len(indexes) - n_undervalued,
        "top_codes": top_codes,
        "top_index": [indexes[code] for code in top_codes],
    }


def assert_sheets_match_report(report: dict, sheets: dict[int, str]) -> None:
    """Assert that following the pagination links from the first sheet yields the full report."""

    def get_display_names(entries: Rows) -> list[str]:
        return [
            re.sub(r"[\x00-\x1f]", " ", entry["sector_name"]).strip()
            for entry in entries
        ]

    def find_elements(path: str) -> list:
        return [element for page in pages for element in page.iterfind(f".//{path}")]

    pages = [ElementTree.fromstring(sheets[1])]
    while pages[-1].find(f".//nav/a[@href='?sheet={len(pages) + 1}']") is not None:
        pages.append(ElementTree.fromstring(sheets[len(pages) + 1]))
    assert len(pages) == len(sheets)
    points = [line.get("points").split() for line in find_elements("polyline")]
    assert [name.text.strip() for name in find_elements("h3")] == get_display_names(
        report["panel"]
    )
    assert [
        name.text.strip() for name in find_elements("td/span")
    ] == get_display_names(report["series"])
    assert [item[0].text.strip() for item in pages[0].iter("li")] == get_display_names(
        report["top"]
    )
    assert list(map(len, points)) == [
        sum(value is not None for value in line["index_values"])
        for line in report["series"]
    ]
    assert all(
        0 <= int(point.split(",")[1]) <= PLOT_HEIGHT
        for line in points
        for point in line
    )
    for figure in find_elements("figure"):
        line_styles, legend_styles = (
            [
                (element.get("stroke"), element.get("stroke-dasharray"))
                for element in figure.iter(tag)
            ]
            for tag in ("polyline", "path")
        )
        dates = [label.text for label in figure.iterfind(".//text[@class='date']")]
        assert line_styles == legend_styles and len(set(line_styles)) == len(
            line_styles
        )
        assert (dates[0], dates[-1]) == (report["labels"][0], report["labels"][-1])
    assert (NOTICES["no_data"] in sheets[1]) == (report["state"] == "no_data")


@check
def publish_daily_pages(rows: Rows, data_dir: str) -> None:
    sheets_by_universe = group_rows(rows, "universe_id")
    reports = run_statement("documents_of_responses", data_dir)
    page_ids = {
        row["universe_id"]: row["page_id"]
        for row in run_sql("FROM universes", data_dir)
    }
    fetches = group_rows(run_statement("fetch_outcomes", data_dir), "universe_id")
    assert len(sheets_by_universe) == len(reports)
    for report in reports:
        universe_id, state = report["universe_id"], report["state"]
        sheets, status_counts = sheets_by_universe[(universe_id,)], Counter(
            card["status"] for card in report["panel"]
        )
        expected = {
            "page_id": page_ids[universe_id],
            "decision": (
                "no_page"
                if page_ids[universe_id] is None
                else {"ok": "publish"}.get(state, state)
            ),
            "report_date": report["report_date"],
            "n_listed": len(fetches.get((universe_id,), [])),
            "n_unfetched": sum(
                fetch["outcome"] != "ok" for fetch in fetches.get((universe_id,), [])
            ),
            "n_cards": len(report["panel"]),
            "n_overheated": status_counts["overheated"],
            "n_undervalued": status_counts["undervalued"],
            "top_codes": [entry["code"] for entry in report["top"]],
        }
        assert [select_fields(sheet, *expected) for sheet in sheets] == [
            expected
        ] * len(sheets)
        if expected["decision"] == "publish":
            pages = {
                sheet["sheet_no"]: json.loads(sheet["post_body"])["content"]
                for sheet in sheets
            }
            assert_sheets_match_report(report, pages)
            assert len({sheet["file_name"] for sheet in sheets}) == len(sheets)
        else:
            (row,) = sheets
            assert (row["sheet_no"], row["file_name"], row["post_body"]) == (
                0,
                None,
                None,
            )


@check
def heavy_codes_approx(rows: Rows, data_dir: str) -> None:
    raw_bars = run_sql("SELECT code, fetched_at FROM daily_bars", data_dir)
    counts = Counter(
        (row["fetched_at"].date().replace(day=1), row["code"]) for row in raw_bars
    )
    monthly_totals = Counter(month for month, _ in counts.elements())
    heavy_hitters = group_rows(rows, "month_start", "code")
    assert {
        key for key, n in counts.items() if n >= 0.02 * monthly_totals[key[0]]
    } <= heavy_hitters.keys()
    for key, (row,) in heavy_hitters.items():
        assert row["month_rows"] == monthly_totals[key[0]] <= 100 * counts[key]
        assert abs(row["approx_rows"] - counts[key]) <= 0.005 * row["month_rows"]


@check
def indicator_quantiles_approx(rows: Rows, data_dir: str) -> None:
    samples = defaultdict(list)
    for record in run_statement("current_records", data_dir):
        for name in INDICATORS:
            if record[name] is not None:
                samples[record["trade_date"].replace(day=1), name].append(record[name])
    assert sorted((row["month_start"], row["indicator"]) for row in rows) == sorted(
        samples
    )
    for row in rows:
        values = np.array(samples[row["month_start"], row["indicator"]])
        assert row["n_values"] == len(values)
        for percentile in (5, 25, 50, 75, 95):
            estimate = row[f"p{percentile:02d}"]
            assert estimate in values
            assert 100 * np.mean(values < estimate) <= percentile + 0.5
            assert 100 * np.mean(values <= estimate) >= percentile - 0.5


@check
def overheated_codes_approx(rows: Rows, data_dir: str) -> None:
    codes = defaultdict(set)
    overheated = defaultdict(set)
    for record in run_statement("dated_records", data_dir):
        day = record["trade_date"]
        period_starts = (
            day,
            day - timedelta(day.weekday()),
            day.replace(day=1),
            date(day.year, 1, 1),
        )
        for period in zip(("day", "week", "month", "year"), period_starts, strict=True):
            codes[period].add(record["code"])
            if is_overheated(record):
                overheated[period].add(record["code"])
    assert sorted((row["grain"], row["period_start"]) for row in rows) == sorted(codes)
    for row in rows:
        for column, codes_by_period in (
            ("approx_codes", codes),
            ("approx_overheated", overheated),
        ):
            exact_count = len(codes_by_period[row["grain"], row["period_start"]])
            assert abs(row[column] - exact_count) <= 0.05 * exact_count


@check
def correlation_spanning_tree(rows: Rows, data_dir: str) -> None:
    edges = [
        select_fields(pair, "universe_id", "code_a", "code_b")
        | {"correlation": round(pair["correlation"], 6)}
        for pair in run_statement("pair_correlations", data_dir)
        if pair["correlation"] is not None
    ]
    edges.sort(key=lambda edge: (-edge["correlation"], edge["code_a"], edge["code_b"]))
    components, forest = {}, []
    for edge in edges:
        endpoints = [
            (edge["universe_id"], edge[column]) for column in ("code_a", "code_b")
        ]
        component_a, component_b = (components.get(node, {node}) for node in endpoints)
        if component_a != component_b:
            components |= dict.fromkeys(
                component_a | component_b, component_a | component_b
            )
            forest.append(edge)
    assert_same_rows(rows, forest)


@check
def lookalike_series_approx(rows: Rows, data_dir: str) -> None:
    bars_by_code = load_sorted_series("priced_bars", data_dir, "code")
    days = sorted({bar["trade_date"] for bars in bars_by_code.values() for bar in bars})
    vectors = {}
    for (code,), bars in bars_by_code.items():
        bar_pairs = zip(bars, bars[1:], strict=False)
        returns = {
            curr["trade_date"]: curr["close_price"] / prev["close_price"] - 1
            for prev, curr in bar_pairs
        }
        if len(returns) >= 75 and any(returns.values()):
            vector = np.array([returns.get(day, 0.0) for day in days])
            vectors[code] = vector / np.linalg.norm(vector)
    similarities = {
        (a, b): float(vectors[a] @ vectors[b])
        for a, b in combinations(sorted(vectors), 2)
    }
    expected_pairs = {pair for pair, cosine in similarities.items() if cosine >= 0.9}
    for pair, (row,) in group_rows(rows, "code_a", "code_b").items():
        assert pair in expected_pairs and is_close(
            row["similarity"], similarities[pair]
        )
    assert len(expected_pairs) - len(rows) <= round(0.1 * len(expected_pairs))


@check
def universe_leading_factor(rows: Rows, data_dir: str) -> None:
    actual_by_universe = group_rows(
        sorted(rows, key=lambda row: row["code"]), "universe_id"
    )
    records_by_universe = group_rows(
        run_statement("current_records", data_dir), "universe_id"
    )
    for universe, records in records_by_universe.items():
        days = {record["trade_date"] for record in records}
        changes = {
            (record["code"], record["trade_date"]): record["change_pct"]
            for record in records
        }
        codes = sorted({code for code, _ in changes})
        series = {
            code: [changes.get((code, day)) or 0.0 for day in days] for code in codes
        }
        varying_codes = [code for code in codes if len(set(series[code])) > 1]
        actual = actual_by_universe.pop(universe, [])
        assert [row["code"] for row in actual] == (
            varying_codes if len(varying_codes) > 1 else []
        )
        if actual:
            corr_matrix = np.corrcoef([series[code] for code in varying_codes])
            eigenvalue = np.linalg.eigvalsh(corr_matrix)[-1]
            loadings = np.array([row["loading"] for row in actual])
            assert np.allclose(corr_matrix @ loadings, eigenvalue * loadings)
            assert np.isclose(loadings @ loadings, 1) and loadings.sum() >= -1e-12
            assert {row["n_codes"] for row in actual} == {len(varying_codes)}
            assert np.allclose(
                [row["explained_share"] for row in actual],
                eigenvalue / len(varying_codes),
            )
    assert not actual_by_universe


def iter_forward_windows(data_dir: str) -> Iterable[tuple[dict, Rows]]:
    """Yield each record with no null indicators and its next five records, if all five exist."""
    for series in load_sorted_series(
        "current_records", data_dir, "universe_id", "code"
    ).values():
        for i, record in enumerate(series[:-5]):
            if all(record[name] is not None for name in INDICATORS):
                yield record, series[i + 1 : i + 6]


@check
def forward_return_model(rows: Rows, data_dir: str) -> None:
    features, targets, target_dates = [], [], []
    for record, (*_, target_record) in iter_forward_windows(data_dir):
        if (record["close_price"] or 0) > 0 and (target_record["close_price"] or 0) > 0:
            features.append([1.0, *(record[name] for name in INDICATORS)])
            targets.append(
                (target_record["close_price"] / record["close_price"] - 1) * 100
            )
            target_dates.append(target_record["trade_date"])
    expected = []
    records = run_statement("current_records", data_dir)
    for month in {record["trade_date"].replace(day=1) for record in records}:
        train_mask = np.array([day < month for day in target_dates], dtype=bool)
        if train_mask.sum() >= 100:
            x = np.array(features)[train_mask]
            y = np.array(targets)[train_mask]
            ridge_penalty = math.sqrt(0.01 * len(y)) * np.eye(8)[1:]
            coefficients = np.linalg.lstsq(
                np.vstack([x, ridge_penalty]), np.append(y, np.zeros(7))
            )[0]
            names = ("intercept", *(f"w_{name}" for name in INDICATORS), "rmse")
            values = [
                *coefficients.tolist(),
                math.sqrt(np.mean((x @ coefficients - y) ** 2)),
            ]
            expected.append(
                {"month_start": month, "n_train": len(y)}
                | dict(zip(names, values, strict=True))
            )
    assert_same_rows(rows, expected)


@check
def overheat_forecast(rows: Rows, data_dir: str) -> None:
    split_date = date(2022, 3, 1)
    train_labels = []
    holdout_rows = []
    for record, forward_window in iter_forward_windows(data_dir):
        if not is_overheated(record):
            label = int(any(map(is_overheated, forward_window)))
            if forward_window[-1]["trade_date"] < split_date:
                train_labels.append(label)
            if record["trade_date"] >= split_date:
                holdout_rows.append(
                    select_fields(record, *RECORD_KEY) | {"label": label}
                )
    assert_same_rows(
        [select_fields(row, *RECORD_KEY, "label") for row in rows], holdout_rows
    )
    assert all(0 < row["probability"] < 1 for row in rows)

    def log_loss(probabilities) -> float:
        labels = np.array([row["label"] for row in rows])
        return -np.mean(
            np.log(np.where(labels, probabilities, 1 - np.array(probabilities)))
        )

    if len(train_labels) >= 1000 and len(rows) >= 1000:
        assert log_loss([row["probability"] for row in rows]) <= 0.9 * log_loss(
            np.mean(train_labels)
        )


@check
def indicator_regimes(rows: Rows, data_dir: str) -> None:
    records = run_statement("current_records", data_dir)
    complete_records = [
        record
        for record in records
        if all(record[name] is not None for name in INDICATORS)
    ]
    assignments = group_rows(rows, *RECORD_KEY)
    assert len(rows) == len(complete_records)
    if not complete_records:
        return
    regimes = np.array(
        [
            assignments[tuple(map(record.get, RECORD_KEY))][0]["regime"]
            for record in complete_records
        ]
    )
    values = np.array(
        [[record[name] for name in INDICATORS] for record in complete_records]
    )
    z_scores = (values - values.mean(0)) / np.where(
        np.ptp(values, axis=0), values.std(0), np.inf
    )
    rsi = values[:, INDICATORS.index("rsi")]

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            z_scores[labels == label].var(0).sum() * np.sum(labels == label)
            for label in set(labels)
        )

    n_regimes = min(6, len(np.unique(values, axis=0)))
    assert set(regimes) == set(range(n_regimes))
    centroids = np.array(
        [z_scores[regimes == regime].mean(0) for regime in range(n_regimes)]
    )
    assert np.all(np.diff(centroids[:, INDICATORS.index("rsi")]) >= -1e-12)
    assert (
        np.mean(
            np.linalg.norm(z_scores[:, None] - centroids, axis=2).argmin(1) == regimes
        )
        >= 0.97
    )
    assert (
        compute_inertia(regimes)
        <= 0.85 * compute_inertia(np.digitize(rsi, [30, 40, 50, 60, 70])) + 1e-9
    )


@check
def bad_bar_detector(rows: Rows, data_dir: str) -> None:
    bars = run_statement("current_bars", data_dir)
    scored_bars = group_rows(rows, "code", "trade_date")
    assert len(rows) == len(scored_bars) == len(bars)
    jumps = [
        jump
        for jump in run_statement("price_jump_alerts", data_dir)
        if jump["kind"] != "return"
    ]
    invalid_bars = [
        bar for bar in bars if (bar["close_price"] or 0) <= 0 or bar["volume"] is None
    ]
    assert all(
        scored_bars[bar["code"], bar["trade_date"]][0]["is_suspect"]
        for bar in jumps + invalid_bars
    )
    assert sum(row["is_suspect"] for row in rows) <= len(
        jumps + invalid_bars
    ) + 0.05 * len(bars)
