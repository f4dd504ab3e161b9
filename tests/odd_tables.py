"""Small versions of all raw tables with a high proportion of edge cases.

All data is synthetic, including the corrupted cells and files.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import INF, NAN, day, write_parquet
from tickloom import schemas

TICKERS = [
    "AAA",
    "aaa ",
    "",
    "NULL",
    "éqt",
    'Q"1,X',
    "\U0001f4c8",
    "Ａ",
    "HOT",
    "SHORT",
]
BAD_NUMBERS = [None, NAN, INF, -INF]
NUMBER_CELLS = [
    *("12.5", "7", " 3.25\t", "1e2", "-4.5E-1", "+.5", "6.", "0", "-0.0", "\u00a09"),
    *("", "n/a", "NaN", "inf", "-", "1d", "0x1p3", "1e999", "1_000", "1,204.50", "١٢"),
]
DATE_CELLS = [
    *(
        "2024-01-02",
        "2024-01-03",
        "2024-01-04 23:30:00-05:00",
        "2024-02-29T00:00:00+14:00",
    ),
    *(
        "2023-02-29",
        "2024-13-01",
        "01/02/2024",
        "2024-1-2",
        " 2024-01-02",
        "0000-01-01",
        "",
    ),
]


def _maybe_corrupt(
    rng: random.Random, value, probability: float, replacements=BAD_NUMBERS
):
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_bar(rng: random.Random, date, ticker, close: float) -> tuple:
    prices = (close + rng.choice([-1, 0, 1]), close + rng.choice([-2, 2]), close - 1)
    return (
        _maybe_corrupt(rng, date, 0.01, [None]),
        _maybe_corrupt(
            rng, ticker, 0.1, [None, ticker.lower(), ticker.upper(), ticker.upper()]
        ),
        *(_maybe_corrupt(rng, price, 0.1) for price in prices),
        _maybe_corrupt(rng, close, 0.03, [*BAD_NUMBERS, 0.0, -close]),
        _maybe_corrupt(rng, close, 0.1),
        _maybe_corrupt(
            rng, rng.choice([100.0, 200.0, 350.0]), 0.06, [*BAD_NUMBERS, 0.0, -5.0]
        ),
    )


def _generate_prices(rng: random.Random) -> list:
    rows = [(day(1), "NEVER", 1.0, 1.0, 1.0, NAN), (None,) * 8]
    rows += [(day(n), "FLAT", 0.1, 0.1, 0.1, 0.1, 0.1, 10.0) for n in range(-30, 10)]
    for day_offset, close in enumerate([30.0, 30.0, 10.0, 10.5, 0.0, 100.0, 80.0]):
        rows.append((day(day_offset), "SPLITS", close, close, close, close, 10.0, 1.0))
    for ticker in TICKERS:
        close = rng.uniform(20, 200)
        for day_offset in range(-2, 1) if ticker == "SHORT" else range(-50, 40):
            close = round(close * (1 + rng.choice([0, 1, 1]) * rng.gauss(0, 0.02)), 2)
            n_bars = 8 if ticker == "HOT" else rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
            rows += [
                _generate_bar(rng, day(day_offset), ticker, close + i)
                for i in range(n_bars)
            ]
    return rows + rows[::7]


def _generate_price_updates(rng: random.Random) -> list:
    start = datetime(2024, 2, 10, 22, tzinfo=UTC)
    rows = []
    for update_id in rng.sample(range(-50, 1000), 260):
        ticker = rng.choice([*TICKERS[2:], "HOT", "HOT", "NEW"])
        date = day(
            41 if ticker == "HOT" else rng.choice([-400, -20, 25, 38, 39, 40, 41, 42])
        )
        fetched_at = start + timedelta(
            minutes=rng.choice([0, 59, 60, 119, 120, 1500, 60_000])
        )
        is_repeat = rows and rng.random() < 0.25
        bar = (
            rows[-1][2:]
            if is_repeat
            else _generate_bar(rng, date, ticker, rng.choice([50.0, 51.0]))
        )
        rows.append((update_id, fetched_at, *bar))
    rows.append(
        (5000, start - timedelta(days=3), day(41), "REJECTED", 1.0, 1.0, 1.0, INF)
    )
    return rows + rows[::5]


def _render_csv(rng: random.Random, header: list[str], rows: list[list[str]]) -> str:
    def format_cell(text: str) -> str:
        needs_quotes = (
            any(character in text for character in ',"\n') or rng.random() < 0.05
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [",".join(map(format_cell, cells)) for cells in (header, *rows)]
    lines.insert(rng.randrange(len(lines) + 1), rng.choice(["", " \t"]))
    newline = rng.choice(["\n", "\r\n"])
    return newline.join(lines) + rng.choice(["", newline])


def _generate_rows(
    rng: random.Random, choices_per_column: list, count: int
) -> list[list[str]]:
    return [
        [rng.choice(choices) for choices in choices_per_column] for _ in range(count)
    ]


def _generate_price_files(rng: random.Random) -> list:
    default_header = ",".join(schemas.BAR_COLUMNS)
    files = [
        ("null.csv", None),
        ("empty.csv", ""),
        ("blank.csv", " \n\t\r\n"),
        ("head.csv", default_header),
    ]
    duplicate_csv = f"{default_header}\n2024-03-01,tie,1,,1,1,1,5\n"
    files += [("b/same.csv", duplicate_csv), ("a b/same.CSV", duplicate_csv)]
    choices = {
        "date": DATE_CELLS,
        "ticker": [*TICKERS, " ", "A\nB"],
        "remark": ['said "no", twice', "two\nlines", ""],
    }
    for file_index in range(24):
        header = [
            *schemas.BAR_COLUMNS,
            *rng.sample(["remark", "close", "Adj Close", ""], 2),
        ]
        rng.shuffle(header)
        header = [
            _maybe_corrupt(rng, n, 0.2, [n.upper(), n.title(), f" {n}"]) for n in header
        ]
        rows = _generate_rows(
            rng, [choices.get(name.lower(), NUMBER_CELLS) for name in header], 25
        )
        ragged = [
            _maybe_corrupt(rng, cells, 0.2, [cells[:-3], [*cells, "9"]])
            for cells in rows
        ]
        files.append(
            (
                f"raw/export {file_index}.csv",
                _render_csv(rng, header, ragged + ragged[:2]),
            )
        )
    for part, day_offsets in enumerate((range(0, 14), range(10, 30))):
        rows = [
            [str(day(n)), "long", "1", "2", "1", str(10 + n % 4), str(n + 1)]
            for n in day_offsets
        ]
        files.append(
            (
                f"long_{part}.csv",
                _render_csv(rng, list(schemas.REQUIRED_BAR_COLUMNS), rows),
            )
        )
    return files


def _generate_downloads(rng: random.Random) -> tuple[list, list]:
    symbols = ["AAA", "aaa", " bbb\t", "CCC", "éqt", "", " ", None, "CLOSE", "#X"]
    fields = [
        "Open",
        "High",
        " LOW ",
        "Close",
        "close",
        "Adj Close",
        "Volume",
        "Dividends",
    ]

    def sample_symbols() -> list:
        return rng.choices(symbols, k=rng.choice([0, 1, 1, 3, 6]))

    def generate_ticker_file() -> str:
        entries = ["# made up", *(symbol or "" for symbol in sample_symbols())]
        return rng.choice(["\n", "\r", "\r\n"]).join(entries)

    downloads = []
    rows = [(999, "2024-01-02", ["1"] * 6)]
    for download_id in range(90):
        response_tickers = rng.sample(
            ["AAA", "BBB", "ccc", "ÉQT", "CLOSE", "OTHER", None], 4
        )
        columns = [
            (ticker, name)
            for ticker in response_tickers
            for name in rng.sample(fields, 6)
        ]
        flat_columns = [(name, None) for name in rng.sample(fields, 6)]
        swapped_columns = [column[::-1] for column in columns]
        header = rng.choice(
            [columns, columns, swapped_columns, flat_columns, flat_columns, []]
        )
        sources = (
            sample_symbols(),
            generate_ticker_file(),
            generate_ticker_file(),
            sample_symbols(),
        )
        limit = rng.choice([None, 0, -1, 1, 2, 2**31 - 1])
        nullable_sources = (
            _maybe_corrupt(rng, source, 0.5, [None]) for source in sources
        )
        downloads.append((download_id, *nullable_sources, limit, header))
        for _ in range(rng.choice([0, 6, 12])):
            cells = rng.choices(
                [*NUMBER_CELLS, None], k=rng.choice([len(header)] * 3 + [3, 40])
            )
            rows.append(
                (download_id, rng.choice([*DATE_CELLS, *DATE_CELLS[:4], None]), cells)
            )
    return downloads, rows + rows[::6]


def _predictions(rng: random.Random) -> list:
    rows = [
        ("one day", "baseline", day(1), "A", 1.0, 0.01, 1.0, 1.0),
        ("no labels", "baseline", day(1), "A", 1.0, 0.01, None, 1.0),
        ("unusable", "baseline", day(1), "A", 1.0, INF, 1.0, NAN),
        (
            "one class",
            "random_forest",
            day(1),
            "A",
            1.0,
            1.5,
            1.0,
            1.0,
            0.0,
            [0, 1],
            [0, 80],
        ),
    ]
    rows += [("in cash", "baseline", day(n), "A", 1.0, 0.0, 0.0, 0.0) for n in range(4)]
    for run_id in ("hot", "", ' r,"2"\n'):
        for model in ("baseline", "logistic_regression", "random_forest"):
            for _ in range(150 if run_id == "hot" else 40):
                future_return = _maybe_corrupt(
                    rng, rng.gauss(0.004, 0.02), 0.04, [-1.0, -2.5, 0.0]
                )
                probability = rng.choice([0.1, 0.45, 0.5, 0.55, 0.6, 0.7, 1.0])
                class_scores = [
                    0.5,
                    _maybe_corrupt(rng, probability, 0.1, [*BAD_NUMBERS, 1.2]),
                ]
                scores = (
                    None
                    if model == "baseline"
                    else _maybe_corrupt(rng, class_scores, 0.1, [None, [], [0.5]])
                )
                rows.append(
                    (
                        run_id,
                        model,
                        _maybe_corrupt(rng, day(rng.randrange(24, 38)), 0.03, [None]),
                        rng.choice(["A", "a", "B ", "", "\U0001f4c8", "Ａ", None]),
                        10.0,
                        _maybe_corrupt(rng, future_return, 0.08),
                        _maybe_corrupt(
                            rng, float(future_return > 0), 0.1, [*BAD_NUMBERS, 0.5, 2.0]
                        ),
                        _maybe_corrupt(
                            rng,
                            rng.choice([0.0, 1.0]),
                            0.25,
                            [*BAD_NUMBERS, 0.7, -1.0, 2.0],
                        ),
                        0.0,
                        scores,
                        scores,
                    )
                )
    return rows + rows[::9]


def _generate_portfolio_returns(rng: random.Random) -> list:
    series = [
        [0.01],
        [0.0] * 35,
        [0.1] * 35,
        [None, NAN, INF],
        [-0.5, 0.1],
        [0.1, -1.0, 0.5],
        [-1.0, 0.2, 0.2],
        [-1.5, 0.2, -0.1, -3.0, 0.1],
        [0.1, -2.0, 0.1],
        [0.25, -0.2, 0.25, -0.2, 0.0, 0.0],
        [0.0] * 39 + [0.05],
        *(
            [_maybe_corrupt(rng, rng.gauss(0.001, 0.02), 0.1) for _ in range(70)]
            for _ in range(3)
        ),
    ]
    rows = [
        (series_id, ["model_long_cash", ""][series_id % 2], day(2 * i), value)
        for series_id, values in enumerate(series, start=-2)
        for i, value in enumerate(values)
    ]
    return rows + rows[::3]


RESULT_HEADERS = {
    "model_metrics.csv": "timestamp_utc model test_rows accuracy f1".split(),
    "backtest_metrics.csv": "strategy cumulative_return sharpe_ratio max_drawdown win_rate".split(),
    "benchmark_results.csv": "engine ticker_count partitions rows runtime_seconds".split(),
    "stage_times.csv": "run_id ticker_limit model stage runtime_seconds git_commit".split(),
}
RESULT_NUMBERS = [
    *NUMBER_CELLS[:12],
    *"10 10.0 0.00005 0.03125 -0.00001 1e23 0.12345".split(),
]
RESULT_TEXTS = {
    "model": ["random_forest", "random_forest", "baseline", ""],
    "strategy": [
        "model_long_cash",
        "model_long_cash",
        "equal_weight_buy_hold",
        " other",
        "",
    ],
    "engine": ["spark", "Spark", ""],
    "stage": [
        "download",
        "feature_engineering",
        "train",
        "benchmark",
        "total_pipeline",
        "",
    ],
    "ticker_limit": ["10", "10.0", " 1e1", "10.5", "ten", "", ""],
    "git_commit": ["0041377", "1e5", ""],
    "note": ['tagged "nightly", cold', "two\nlines"],
}
METADATA_LINES = [
    *(
        "ticker_limit=10",
        "ticker_limit = +50",
        "ticker_limit=10.0",
        "limit=-3",
        "Limit=8",
    ),
    *(
        "model=random_forest",
        "model=",
        "\thostname = a=b ",
        "git_commit=0041377",
        "git_commit=",
    ),
    *(
        "timestamp=noon:",
        "timestamp=2025",
        "- model=x",
        "-key=1",
        "=only value",
        "no sign",
        "",
    ),
    *("exit_code=0", "exit_code=0", "exit_code=1", "exit_code=00"),
]


def _generate_result_file(rng: random.Random, default_header: list[str]) -> str | None:
    header = [
        *default_header,
        *rng.sample(["note", "F1", "", "a.b`c", "hostname", default_header[1]], 2),
    ]
    header = rng.sample(header, len(header) - rng.choice([0, 0, 1]))
    choices = [RESULT_TEXTS.get(name, RESULT_NUMBERS) for name in header]
    rows = _generate_rows(rng, choices, rng.choice([0, 3, 8]))
    ragged = [
        _maybe_corrupt(rng, cells, 0.06, [cells[:2], cells[:-1], [*cells, ""]])
        for cells in rows
    ]
    return _maybe_corrupt(rng, _render_csv(rng, header, ragged), 0.1, [None, "", "\n "])


def _generate_run_files(rng: random.Random) -> list:
    run_dirs = [
        *(
            f"2025-01-{n:02}_1200{'30' * (n % 2)}_limit_10_random_forest"
            for n in range(1, 25)
        ),
        *(
            "9999-99-99_9999_limit_050_a.b-c",
            "2025-01-01_12000_limit_10_baseline",
            "limit_7",
        ),
        *("baseline_vs_logistic_regression_nolimit_3", "größe 50% +1", "summary_plots"),
        *("limit_99999999999999999999_limit_4", "limit_5x_limit_6", ""),
    ]
    subdirs = [
        "",
        "results/",
        "data/results/",
        "backup/z/",
        "backup-2/",
        "out/data/results/",
    ]
    files = {
        "model_metrics.csv": "model\nroot",
        "notes/old/metadata.txt": "model=x",
        "bare/metadata.txt": None,
        "done/stage_times.csv": "stage\ndownload\nfeature_engineering\ntrain\nbacktest\nbenchmark",
    }
    for run_dir in run_dirs:
        files[f"{run_dir}/run.log"] = "made-up log"
        if rng.random() < 0.8:
            newline = rng.choice(["\n", "\r", "\r\n"])
            files[f"{run_dir}/metadata.txt"] = newline.join(
                rng.choices(METADATA_LINES, k=7)
            )
        for name, default_header in RESULT_HEADERS.items():
            for subdir in rng.sample(subdirs, rng.choice([0, 1, 1, 2, 3])):
                files[f"{run_dir}/{subdir}{name}"] = _generate_result_file(
                    rng, default_header
                )
    return list(files.items())


def _generate_benchmark_timings(rng: random.Random) -> list:
    return [
        (
            i // 10,
            rng.choice(["spark", "spark", "spark", "Spark", None]),
            rng.choice([3, 10, 10, None]),
            rng.choice([1, 2, 4, None]),
            _maybe_corrupt(
                rng,
                rng.choice([1.0, 2.0, 2.0, 3.5]),
                0.3,
                [*BAD_NUMBERS, 0.0, -1.0, 1e300],
            ),
        )
        for i in range(160)
    ] + [(99, "untimed", 3, 1, NAN)]


def _generate_instance_usage(rng: random.Random, run_files: list) -> list:
    run_ids = [
        None,
        None,
        "unknown",
        *(path.split("/")[0] for path, _ in run_files[::12]),
    ]
    rows = [
        (
            usage_id,
            rng.choice(run_ids),
            rng.choice(["t3_medium", "t3_large", "T3_LARGE", "t3.large", "", None]),
            _maybe_corrupt(rng, rng.uniform(-1, 5), 0.2),
            rng.choice([None, 0, 1, 4]),
        )
        for usage_id in range(80)
    ]
    return rows + rows[::4]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    downloads, download_rows = _generate_downloads(rng)
    run_files = _generate_run_files(rng)
    tables = {
        "prices": (_generate_prices(rng), schemas.BARS_SCHEMA),
        "price_updates": (_generate_price_updates(rng), schemas.PRICE_UPDATES_SCHEMA),
        "price_files": (_generate_price_files(rng), schemas.TEXT_FILES_SCHEMA),
        "downloads": (downloads, schemas.DOWNLOADS_SCHEMA),
        "download_rows": (download_rows, schemas.DOWNLOAD_ROWS_SCHEMA),
        "predictions": (_predictions(rng), schemas.PREDICTIONS_SCHEMA),
        "portfolio_returns": (
            _generate_portfolio_returns(rng),
            schemas.PORTFOLIO_RETURNS_SCHEMA,
        ),
        "run_files": (run_files, schemas.TEXT_FILES_SCHEMA),
        "benchmark_timings": (
            _generate_benchmark_timings(rng),
            schemas.BENCHMARK_TIMINGS_SCHEMA,
        ),
        "instance_usage": (
            _generate_instance_usage(rng, run_files),
            schemas.INSTANCE_USAGE_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(
            output_dir / f"{name}.parquet", rng.sample(rows, len(rows)), schema
        )
