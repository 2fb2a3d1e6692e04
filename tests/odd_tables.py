"""Small input tables covering edge cases. All symbols, prices and malformed files are synthetic test data."""

import math
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN = math.nan
START = datetime(2024, 5, 1, 23, 30, tzinfo=UTC)

_BAR_FIELDS = [
    ("symbol", pa.string()),
    ("trade_date", pa.date32()),
    *(
        (name, pa.float64())
        for name in (
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "adj_close",
        )
    ),
    ("volume", pa.int64()),
]
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_FORM_TYPE = pa.list_(
    pa.struct([("field_name", pa.string()), ("field_value", pa.float64())])
)
SCHEMAS = {
    "daily_bars": _BAR_FIELDS,
    "bar_feed": [
        ("delivery_id", pa.int64()),
        ("fetched_at", _TIMESTAMP_TYPE),
        *_BAR_FIELDS,
    ],
    "watchlists": [
        ("watchlist_id", pa.int64()),
        ("list_title", pa.string()),
        ("symbols", pa.list_(pa.string())),
        ("start_date", pa.date32()),
        ("end_date", pa.date32()),
    ],
    "csv_exports": [
        ("export_id", pa.int64()),
        ("exported_at", _TIMESTAMP_TYPE),
        *((name, pa.string()) for name in ("symbol", "train_csv", "test_csv")),
    ],
    "score_requests": [
        ("request_id", pa.int64()),
        ("received_at", _TIMESTAMP_TYPE),
        *_BAR_FIELDS[:2],
        ("form_fields", _FORM_TYPE),
    ],
    "prediction_log": [
        ("prediction_id", pa.int64()),
        ("logged_at", _TIMESTAMP_TYPE),
        ("run_id", pa.int64()),
        ("model_name", pa.string()),
        ("model_order", pa.int32()),
        ("split_name", pa.string()),
        *_BAR_FIELDS[:2],
        ("predicted", pa.float64()),
    ],
}


def build():
    rng = np.random.default_rng(7)
    bars = _make_daily_bars(rng)
    feed = _make_feed(rng, bars)
    tables = {
        "daily_bars": bars,
        "bar_feed": feed,
        "score_requests": _make_requests(
            rng, bars + [delivery[2:] for delivery in feed]
        ),
        "prediction_log": _make_predictions(rng, bars),
    }
    with_duplicates = {
        name: rows + rows[::9] + [rows[3]] * (len(rows) // 2)
        for name, rows in tables.items()
    }
    shuffled = {
        name: [rows[n] for n in rng.permutation(len(rows))]
        for name, rows in with_duplicates.items()
    }
    return {
        **shuffled,
        "watchlists": _make_watchlists(),
        "csv_exports": _make_exports(),
    }


def write(output_dir, tables):
    for name in SCHEMAS:
        write_file(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_file(path, table_name, rows):
    schema = pa.schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        temp_path,
    )
    temp_path.rename(path)


def _generate_random_walk(
    rng, symbol, start_date, n_bars, price, step_days=1, volume=100_000
):
    bars = []
    for n in range(n_bars):
        open_price, price = price * (1 + rng.normal(0, 0.005)), price * (
            1 + rng.normal(0, 0.02)
        )
        high, low = max(open_price, price) * (1 + rng.random() / 99), min(
            open_price, price
        ) * (1 - rng.random() / 99)
        prices = [
            round(value, 2)
            for value in (open_price, high, low, price, price * (0.9 + n / n_bars / 10))
        ]
        bars.append(
            (
                symbol,
                start_date + timedelta(n * step_days),
                *prices,
                int(volume * rng.integers(1, 40)),
            )
        )
    return bars


def _inject_missing_values(rng, rows, missing_rate):
    def maybe_set_missing(value):
        if isinstance(value, (str, date)) or rng.random() > missing_rate:
            return value
        return NAN if isinstance(value, float) and rng.random() < 0.5 else None

    return [tuple(map(maybe_set_missing, row)) for row in rows]


def _make_daily_bars(rng):
    long_history = _generate_random_walk(
        rng, "ZQALFA", date(2019, 12, 2), 420, 80.0, 4, volume=3e8
    )
    fund_bars = [
        (s, d, c, c, c, c, a, 0)
        for s, d, _, _, _, c, a, _ in _generate_random_walk(
            rng, "FUND", date(2023, 3, 1), 70, 700.0
        )
    ]
    without_adj_close = [
        (*bar[:6], None, bar[7])
        for bar in _generate_random_walk(rng, "^NOADJ", date(2024, 4, 1), 80, 45.0)
    ]
    return [
        *_inject_missing_values(rng, long_history, 0.01),
        *_generate_random_walk(rng, "ZQBETA", date(2022, 9, 20), 150, 12.0),
        *(
            (
                "SINKING",
                date(2020, 4, 9) + timedelta(n),
                *[30.0 - n * n / 3] * 5,
                900 + n,
            )
            for n in range(13)
        ),
        *fund_bars,
        *without_adj_close,
        *_generate_random_walk(rng, "ZQGAMA", date(2021, 12, 20), 45, 30.0),
        *_generate_random_walk(rng, "ZQGAMA", date(2024, 5, 20), 30, 60.0),
        *(
            (
                "FLAT.X",
                date(2022, 1, 1) + timedelta(n),
                19.08,
                19.08,
                19.08,
                19.08,
                19.08,
                0,
            )
            for n in range(45)
        ),
        *(
            ("RAMP", date(2022, 1, 1) + timedelta(n), *[round(5 + n / 100, 2)] * 5, 700)
            for n in range(18)
        ),
        *(
            (
                "BLANK",
                date(2020, 2, 27) + timedelta(n),
                None,
                NAN,
                None,
                NAN,
                None,
                None,
            )
            for n in range(6)
        ),
        *_generate_random_walk(rng, "SHORT", date(2020, 12, 29), 8, 3.0),
        *_generate_random_walk(rng, "zqalfa", date(2022, 12, 31), 2, 9.0),
        *_generate_random_walk(rng, ' PAD, "Q" ', date(2023, 1, 1), 1, 9.0),
    ]


def _make_feed(rng, bars):
    existing_bars = [bar for bar in bars if bar[0] in ("ZQALFA", "ZQGAMA", "FLAT.X")][
        ::7
    ]
    quotes = existing_bars + _generate_random_walk(
        rng, "NEW", date(2024, 5, 25), 25, 20.0
    )
    quotes += [
        ("ZQALFA", date(2024, 7, 1 + n % 3), *bar[2:])
        for n, bar in enumerate(bars[:120])
    ]
    quotes += [
        (symbol, day, *(2 * p for p in prices), v)
        for symbol, day, *prices, v in quotes[-145:-120:2]
    ]
    quotes = _inject_missing_values(rng, quotes, 0.04)
    quotes += [
        (None, *existing_bars[1][1:]),
        (existing_bars[2][0], None, *existing_bars[2][2:]),
        ("EMPTY", date(2024, 6, 3), *[None] * 6),
    ]
    delivery_ids = rng.permutation(len(quotes))
    return [
        (int(n), START + timedelta(hours=int(rng.integers(0, 6))), *quote)
        for n, quote in zip(delivery_ids, quotes)
    ]


def _make_watchlists():
    return [
        (
            1,
            "padded and repeated",
            ["ZQALFA", " zqbeta ", "ZQBETA", "zqalfa"],
            date(2022, 10, 1),
            date(2023, 1, 9),
        ),
        (2, "unbounded", ["FUND", "ZQGAMA", "UNKNOWN", "", "  ", None], None, None),
        (3, "reversed", ["ZQALFA"], date(2023, 1, 1), date(2022, 1, 1)),
        (4, "no list", None, None, None),
        (5, None, [], None, None),
        (6, "only strangers", ["NOBODY", "\tZQALFA"], None, None),
        (7, "few dates", ["short", "blank"], date(2020, 3, 2), date(2020, 12, 31)),
        (8, "open end", ["^noadj", "ZQGAMA"], date(2024, 5, 15), None),
    ]


def _make_exports():
    header = "Open,High,Low,Close,Adj Close,Volume"
    valid_csv = f"{header}\n1,2,0.5,1.5,1.4,100\n2,3,1,2.5,2.4,300\n4,5,3,,4.4,200\n9,9,8,8.5,,900\n,9,8,8.5,8,900"
    malformed_csv = f'\n{header}\r\n\r\n 1.\t,+.5,-1E+2,7,NaN,1.2000E+03\r\n1d,0x1p3,Infinity,8,"5",1200.0,9\r\n \r\n3,4\r\n'
    train_test_pairs = [
        (valid_csv, valid_csv + "\n"),
        (malformed_csv, valid_csv),
        (
            " Volume\t,Close,Open ,Low,High,Adj Close,Open,Date\n5,5,5,5,5,,6,2020-01-01\n5,6,5,5,5,N/A,7,x\n",
            malformed_csv,
        ),
        (None, ""),
        (valid_csv, header.lower()),
        (valid_csv.replace("Low,Close", "Low,Last"), valid_csv),
        (header, valid_csv),
        (valid_csv, "Open,,High,\n1,null,+3,NA\n2,,-4,nan\r"),
    ]
    return [
        (n, START, None if n == 1 else "ZQALFA", *pair)
        for n, pair in enumerate(train_test_pairs)
    ]


def _make_requests(rng, bars):
    def to_form_fields(bar):
        return list(
            zip(("Open", "High", "Low", "Adj Close", "Volume"), (*bar[2:5], *bar[6:]))
        )

    sampled_bars = [bars[n] for n in rng.integers(0, len(bars), 260)]
    base_form = to_form_fields(bars[-30])
    edge_case_forms = [
        None,
        [],
        [("open", 1.0), ("high", 2.0), ("close", 1.0), ("volume", 5.0)],
        [None, (None, 3.0), *base_form[::-1], ("Extra", 1.0)],
        [("Open", NAN), *base_form],
        [(" Open", 1.0), *base_form[1:]],
    ]
    requests = [(*bar[:2], to_form_fields(bar)) for bar in sampled_bars] + [
        ("ZQALFA", date(2024, 7, 1), fields) for fields in edge_case_forms
    ]
    requests += [
        (None, date(2024, 7, 1), base_form),
        ("ZQALFA", None, base_form),
        ("ZQALFA", date(2019, 12, 2), base_form),
    ]
    return [
        (n, START + timedelta(minutes=n), *request)
        for n, request in enumerate(requests)
    ]


def _make_predictions(rng, bars):
    def get_bars(symbol):
        return [bar for bar in bars if bar[0] == symbol]

    def make_log_rows(run_id, model, order, split, split_bars, noise_scale):
        errors = (
            np.random.default_rng(run_id).normal(0, 1, len(split_bars)) * noise_scale
        )
        return [
            (run_id, model, order, split, *bar[:2], (bar[5] or 1.0) + error)
            for bar, error in zip(split_bars, errors)
        ]

    rows = []
    for split, split_bars in (
        ("train", get_bars("ZQALFA")[:60]),
        ("test", get_bars("ZQALFA")[60:90]),
        ("Test", get_bars("ZQALFA")[:9]),
    ):
        for order, (model, noise_scale) in enumerate(
            [("twin_b", 1), ("twin_a", 1), ("poor", 30), ("broken", NAN)]
        ):
            rows += make_log_rows(1, model, order + 1, split, split_bars, noise_scale)
    rows += make_log_rows(2, "exact", 2, "test", get_bars("FLAT.X"), 0) + make_log_rows(
        2, "near", 1, "test", get_bars("FLAT.X"), 0.01
    )
    rows += make_log_rows(
        3, "lone", 1, "test", get_bars("FUND")[:1], 1
    ) + make_log_rows(4, "untested", 1, "train", get_bars("FUND"), 1)
    rows += make_log_rows(5, "poor", 1, "test", get_bars("ZQBETA"), 9) + make_log_rows(
        5, "lone", 1, "test", get_bars("FUND")[:1], 1
    )
    rows += [
        (6, "lost", 1, "test", None, date(2022, 1, 1), 1.0),
        (6, "lost", 1, "test", "FUND", None, None),
    ]
    return [
        (n, START + timedelta(minutes=int(rng.integers(0, 90))), *row)
        for n, row in enumerate(rows)
    ]
