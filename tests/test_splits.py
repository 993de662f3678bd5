"""Tests for distinguishing stock splits from crashes and bad prints. Prices are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from heatboard import schemas
from heatboard.operators.splits import adjust_for_splits
from tests.brute_force import group_rows
from tests.compare import collect_rows

START = date(2024, 1, 1)
CLOSES = {
    "split": [200.0] * 8 + [101.0] * 8,
    "reverse": [10.0] * 8 + [98.0] * 8,
    "crash": [101.0] * 8 + [18.3] * 8,
    "first_bad": [1000.0] + [100.0] * 15,
    "two_bad": [100.0] * 7 + [1000.0] * 2 + [100.0] * 7,
    "first_two_bad": [1000.0] * 2 + [100.0] * 14,
    "then_bad": [1010.0] * 8 + [101.0, 1020.0] + [103.0] * 6,
    "announced": [150.0] * 8 + [101.0],
    "adjusted": [100.0] * 16,
    "withdrawn": [700.0] * 8 + [100.0] * 8,
}
NOTICES = [
    ("announced", 9.0),
    ("announced", 1.5),
    ("adjusted", 2.0),
    ("withdrawn", 7.0),
]


@pytest.fixture(scope="module")
def adjusted(spark) -> dict[str, list[dict]]:
    bars = [
        (code, START + timedelta(i), close, 10)
        for code, closes in CLOSES.items()
        for i, close in enumerate(closes)
    ]
    corporate_actions = [
        (i, code, START + timedelta(8), factor, datetime(2023, 12, 1))
        for i, (code, factor) in enumerate([*NOTICES, ("withdrawn", None)])
    ]
    adjusted_df = adjust_for_splits(
        spark.createDataFrame(bars, schemas.BAR_SCHEMA),
        spark.createDataFrame(
            corporate_actions, schemas.TABLE_SCHEMAS["corporate_actions"]
        ),
    )
    return {
        code: rows
        for (code,), rows in group_rows(
            collect_rows(adjusted_df.sort("trade_date")), "code"
        ).items()
    }


@pytest.mark.parametrize(
    ("code", "split", "basis"),
    [
        ("split", 2, "inferred"),
        ("reverse", 0.1, "inferred"),
        ("then_bad", 10, "inferred"),
        ("announced", 1.5, "announced"),
        ("crash", None, "doubtful"),
        ("withdrawn", None, "doubtful"),
    ],
)
def test_price_level_shift_is_classified_once(adjusted, code, split, basis):
    bars = adjusted[code]
    shifts = [
        (i, bar["split"], bar["basis"]) for i, bar in enumerate(bars) if bar["basis"]
    ]
    assert shifts == [(8, split, basis)]
    for i, bar in enumerate(bars):
        factor = split if split and i < 8 else 1
        actual = bar["adjusted_close"], bar["adjusted_volume"]
        assert actual == pytest.approx((CLOSES[code][i] / factor, 10 * factor))


@pytest.mark.parametrize("code", ["first_bad", "two_bad", "first_two_bad", "adjusted"])
def test_bad_prints_and_already_adjusted_series_are_unchanged(adjusted, code):
    assert {(bar["split"], bar["factor"]) for bar in adjusted[code]} == {(None, 1)}
