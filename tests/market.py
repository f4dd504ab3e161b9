"""A small synthetic market with mean-reverting daily returns and edge-case tickers and rows."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import INF, NAN, bar, write_parquet
from tickloom import schemas

FIRST_DAY, LAST_DAY = -500, 200


def make_mean_reverting_bars(ticker: str, first_day: int, last_day: int) -> list[tuple]:
    rng = random.Random(ticker)
    close = rng.uniform(20, 200)
    daily_return = 0.0
    rows = []
    for day_offset in range(first_day, last_day + 1):
        daily_return = rng.gauss(-0.5 * daily_return, 0.02)
        close *= 1 + daily_return
        rows.append(
            bar(day_offset, ticker, round(close, 2), float(rng.randrange(100, 900)))
        )
    return rows


def to_price_updates(bars: list[tuple]) -> list[tuple]:
    """Convert bars to price updates with sequential IDs and fetch times one minute apart."""
    start = datetime(2025, 1, 1, tzinfo=UTC)
    return [(n, start + timedelta(minutes=n), *row) for n, row in enumerate(bars)]


def write_market_tables(output_dir: Path) -> None:
    histories = [
        make_mean_reverting_bars(ticker, FIRST_DAY, LAST_DAY + 10)
        for ticker in [*"ABCDEFG", "", "ü"]
    ]
    prices = [row for history in histories for row in history[:-10]]
    prices += make_mean_reverting_bars(
        "LATE", -40, LAST_DAY
    ) + make_mean_reverting_bars("GONE", FIRST_DAY, -100)
    prices += make_mean_reverting_bars("TESTED", 20, 60) + make_mean_reverting_bars(
        "SHORT", 0, 3
    )
    prices += [bar(day_offset, "FLAT", 0.1) for day_offset in range(-150, 30)]
    prices += [
        bar(day_offset, "EVEN", 10.0 + day_offset % 2) for day_offset in range(-150, 30)
    ]
    prices += [
        bar(-200, "a", 0.0, 1e4),
        bar(50, "b", 900.0, 1e5),
        bar(-9, "C", -3.0, 1e3),
    ]
    prices += [
        bar(5, "D", NAN, 1e9),
        bar(6, "D", INF, 1e9),
        bar(7, None, 1.0),
        *prices[::50],
    ]
    updates = [row for history in histories[:6] for row in history[-10:]]
    updates += make_mean_reverting_bars(
        "NEW", LAST_DAY - 5, LAST_DAY + 8
    ) + make_mean_reverting_bars("TINY", 203, 205)
    updates += [bar(LAST_DAY - 2, "g", 77.0), bar(LAST_DAY + 11, "A", NAN)]
    write_parquet(output_dir / "prices.parquet", prices, schemas.BARS_SCHEMA)
    write_parquet(
        output_dir / "price_updates.parquet",
        to_price_updates(updates) * 2,
        schemas.PRICE_UPDATES_SCHEMA,
    )
