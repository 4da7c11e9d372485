"""Generate a small synthetic market dataset with deliberately corrupted rows for tests.

Symbols collide or need escaping, cells and payloads cover every known kind of malformed input, and
each large table is skewed so that one hot key holds about a third of the rows.
"""

import json
import math
from datetime import datetime, time, timedelta
from pathlib import Path
from random import Random

from barwright.schemas import TEXT_COLUMN_BY_FIELD, PRICE_COLUMNS
from barwright.sources.tables import TABLE_SCHEMAS
from tests.rows import (
    make_bar,
    day,
    assign_bar_ids,
    make_object_key,
    line,
    make_message,
    minutes_after_base,
    record,
    run,
    write_parquet_file,
)

INDEX_SYMBOL = "^ZQX"
SYMBOLS = [
    *(
        INDEX_SYMBOL,
        "^ZQ2",
        "A.B",
        "A_B",
        "007",
        "7",
        "abc.ZQ",
        "ABC.ZQ",
        "X Y",
        " PAD ",
        "P&Q=1",
    ),
    *("A+B", "a/b", "5%", "it's", "${x}", "ÅÖ.ZQ", "Ａ", "\U0001f4c8", ""),
]
SESSIONS = [n for n in range(-20, 88) if day(n).weekday() < 5 and n not in (0, 1)]

EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]
EDGE_CASE_VOLUMES = [None, 0, -40, 2**53 + 1]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        "  ",
        " 12 ",
        "+12.5",
        "-0",
        "1e3",
        "1E-2",
        ".5",
        "5.",
        "-1.9",
        "1e400",
        "9" * 30,
    ),
    *(
        "inf",
        "-Infinity",
        "+INF",
        "nan",
        "NaN",
        "1d",
        "1f",
        "0x10",
        "1,000",
        "1_000",
        "1 2",
        "1e",
    ),
    *(
        "\t7",
        "7\n",
        "−5",
        "١٢",
        ".",
        "-",
        'say "hi"',
        "two\r\nlines",
        "back\\slash",
        "x" * 5000,
    ),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "bad",
        "02/01/2025",
        "2025-02-30",
        "2025-3-4",
        "20250304",
        "\t2025-03-04",
    ),
    *(
        " 2025-03-04 ",
        "2025-03-04T23:30:00-03:00",
        "2025-03-041",
        "2024-02-29",
        "1999-12-31",
    ),
]
EDGE_CASE_KEYS = [
    *(None, "", " ", "a%zz", "100%", "raw/readme.txt", 'say "hi"\\\n', "é\U0001f4c8"),
    "raw/dt=2025-02-30/ticker=A_B/data.parquet",
    "raw/dt=2025-03-04/ticker=/data.parquet",
    "raw/dt=2025-03-04/ticker=A_B/data.parquet.tmp",
    "raw/dt%253D2025-03-04/ticker%253DA_B/data.parquet",
    "dt=2025-03-04/ticker=A_B/data.parquet",
    "raw/dt=2025-03-04/ticker=GONE/data.parquet",
    "raw%2Fdt%3d2025-03-04%2Fticker%3dX+Y%2Fdata.parquet",
]
_VALID_PAYLOAD = make_message(0, record(make_object_key("007", day(62))))["payload"]
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "not json",
        "{}",
        "[]",
        f"[{_VALID_PAYLOAD}]",
    ),
    *(
        '{"Records":null}',
        '{"Records":[]}',
        '{"Records":[null,{},{"s3":{"bucket":null}}]}',
    ),
    *(
        _VALID_PAYLOAD[:-3],
        _VALID_PAYLOAD + "x",
        _VALID_PAYLOAD * 2,
        f" {_VALID_PAYLOAD}\n",
    ),
    _VALID_PAYLOAD.replace("Records", "records"),
    _VALID_PAYLOAD.replace('"', "'"),
    json.dumps(json.loads(_VALID_PAYLOAD), indent=2),
]
HEADER_VARIANTS = [
    [["Date"], ["Open"], ["High"], ["Low"], ["Close"], ["Adj Close"], ["Volume"]],
    [
        ["Date", ""],
        ["OPEN", "X"],
        ["high", "X"],
        ["", "Low"],
        ["Close", None],
        ["Adj Close", "X"],
    ],
    [
        ["Date"],
        ["Open Interest"],
        ["Open"],
        [" Low"],
        ["Close"],
        ["Close"],
        ["X", "Volume"],
    ],
    [["date"], ["Open"], ["High"], ["Low"], ["Close"]],
    [["Date"], ["Abertura"], [], ["Low"], ["Close"]],
    [],
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all input tables as Parquet files, with rows in random order."""
    rng = Random(seed)
    bars = _generate_raw_bars(rng)
    runs = _generate_runs(rng)
    watchlist_symbols = [
        *SYMBOLS[:9:2],
        INDEX_SYMBOL,
        "abc.zq",
        "UNKNOWN",
        "P&Q=1",
        "a/b",
    ]
    tables = {
        "raw_bars": bars,
        "legacy_bars": _generate_legacy_bars(rng),
        "ingestion_runs": runs,
        "vendor_quotes": _generate_vendor_quotes(rng, runs),
        "vendor_frames": _generate_vendor_frames(rng),
        "upload_notifications": _generate_notifications(rng, bars),
        "watchlist": [
            {"list_pos": index, "symbol": symbol}
            for index, symbol in enumerate(watchlist_symbols)
        ],
    }
    changes_rng = Random(seed + 1)
    tables["lake_changes"] = _generate_lake_changes(changes_rng, bars)
    tables["refine_requests"] = _generate_refine_requests(
        changes_rng, tables["lake_changes"]
    )
    for name, rows in tables.items():
        write_parquet_file(
            output_dir / f"{name}.parquet",
            TABLE_SCHEMAS[name],
            rng.sample(rows, len(rows)),
        )


def _generate_raw_bars(rng: Random) -> list[dict]:
    market_returns = {day_number: rng.gauss(0, 0.02) for day_number in SESSIONS}
    bars = [make_bar("FLAT", day_number, 5.0) for day_number in SESSIONS]
    bars += [
        make_bar("ONCE", 70),
        make_bar("UNDATED", None),
        make_bar("OLD", -500, 4.0),
        make_bar("OLD", -137, 3.0),
    ]
    for index, symbol in enumerate(SYMBOLS):
        idiosyncratic_volatility = (0.001, 0.012, 0.05)[index % 3]
        history = _generate_price_history(
            rng, symbol, market_returns, idiosyncratic_volatility
        )
        bars += history if index % 6 == 0 else _corrupt_bars(rng, history)
    hot_key_bars = [
        make_bar(INDEX_SYMBOL, 66, 50 + rng.random()) for _ in range(len(bars) // 2)
    ]
    bars += [
        row | {"landed_at": _random_timestamp(rng, 66, 68)} for row in hot_key_bars
    ]
    return assign_bar_ids(rng.sample(bars, len(bars)), first_id=-100)


def _generate_price_history(
    rng: Random,
    symbol: str,
    market_returns: dict[int, float],
    idiosyncratic_volatility: float,
) -> list[dict]:
    adj_close = rng.uniform(20, 80)
    adj_factor = 1.0
    bars = []
    for day_number in SESSIONS:
        adj_close *= math.exp(
            market_returns[day_number] + rng.gauss(0, idiosyncratic_volatility)
        )
        adj_factor *= rng.choices([1, 0.97, 0.5, 3], [60, 2, 1, 1])[0]
        close = round(adj_close * adj_factor, 4)
        volume = rng.randrange(100, 1000) * rng.choices([1, 9], [9, 1])[0]
        prices = {
            "adj_close_price": adj_close,
            "high_price": close + 1,
            "low_price": close / 2,
        }
        bars.append(make_bar(symbol, day_number, close, volume=volume, **prices))
    return bars


def _corrupt_bars(rng: Random, bars: list[dict]) -> list[dict]:
    def maybe_pick_corruption() -> dict:
        corruptions = [
            {rng.choice(PRICE_COLUMNS): rng.choice(EDGE_CASE_PRICES)},
            {"close_price": rng.choice(EDGE_CASE_PRICES)},
            {"volume": rng.choice(EDGE_CASE_VOLUMES)},
            {"trade_date": None},
            {"dt": day(rng.choice(SESSIONS))},
            {"ticker": "MISFILED"},
            {"landed_at": _random_timestamp(rng, 40, 88)},
        ]
        return rng.choice(corruptions) if rng.random() < 0.3 else {}

    return [
        row | maybe_pick_corruption()
        for row in bars
        for _ in range(rng.choices([0, 1, 3], [1, 8, 1])[0])
    ]


def _generate_legacy_bars(rng: Random) -> list[dict]:
    symbols = [*SYMBOLS, "RETIRED"]
    bars = [
        make_bar(symbol, n, rng.uniform(1, 9))
        for symbol in symbols
        for n in range(-28, -15)
    ]
    return assign_bar_ids(
        row
        | {
            "trade_date": _maybe_pick_edge_case(
                rng, f"{row['dt']} 00:00:00", EDGE_CASE_DATES
            )
        }
        for row in _corrupt_bars(rng, bars)
    )


def _generate_runs(rng: Random) -> list[dict]:
    return [
        run(
            run_id,
            started_at=_random_timestamp(rng, 80, 88),
            tickers=_maybe_pick_edge_case(
                rng, rng.choices(SYMBOLS, k=6), [None, [], [None, "7", "7"]]
            ),
            start_arg=_maybe_pick_edge_case(
                rng, day(rng.randrange(70, 86)).isoformat(), EDGE_CASE_DATES
            ),
            end_arg=_maybe_pick_edge_case(rng, None, [*EDGE_CASE_DATES, "2030-01-01"]),
            bucket_name=_maybe_pick_edge_case(
                rng, "main", [None, "", "desk/1", "../up"]
            ),
            key_prefix=_maybe_pick_edge_case(rng, None, ["", "raw", "raw/eq"]),
            local_output=_maybe_pick_edge_case(rng, None, ["", "/trial", "main/raw"]),
            overwrite_flag=rng.random() < 0.5,
            dry_run=rng.random() < 0.15,
        )
        for run_id in range(60)
    ]


def _generate_vendor_quotes(rng: Random, runs: list[dict]) -> list[dict]:
    unlogged_run = run(-1, tickers=SYMBOLS)
    requests = [
        (run_row, ticker)
        for run_row in [*runs, unlogged_run]
        for ticker in run_row["tickers"] or [INDEX_SYMBOL]
    ]
    quotes = []
    for fetch_id, (run_row, symbol) in zip(
        rng.sample(range(-50, 900), 900), requests, strict=False
    ):
        fetch_metadata = {
            "run_id": run_row["run_id"],
            "fetched_at": run_row["started_at"],
            "fetch": fetch_id,
        }
        for index in range(rng.choice([0, 1, 6, 9]) if symbol is not None else 0):
            valid_quote = line(
                symbol, rng.randrange(76, 89), rng.choice([7, 8]), **fetch_metadata
            )
            quotes.append(
                valid_quote
                | _generate_malformed_cells(rng, valid_quote)
                | {"line_no": index + 1}
            )
    hot_key_fetch_ids = range(1000, 1000 + len(quotes) // 2)
    quotes += [
        line(INDEX_SYMBOL, 85, rng.choice([7, 7, 8]), fetch_id)
        for fetch_id in hot_key_fetch_ids
    ]
    return quotes + rng.sample(quotes, 100)


def _generate_vendor_frames(rng: Random) -> list[dict]:
    def generate_cell_row() -> list[str | None] | None:
        full_row = list(
            _generate_malformed_cells(rng, line("", rng.randrange(55, 65))).values()
        )
        return _maybe_pick_edge_case(
            rng, full_row, [full_row[:5], full_row[:2], [*full_row, "extra"], [], None]
        )

    return [
        {
            "frame_id": frame_id,
            "symbol": rng.choice(SYMBOLS),
            "fetched_at": _random_timestamp(rng, 65, 66),
            "headings": HEADER_VARIANTS[frame_id % len(HEADER_VARIANTS)],
            "cell_rows": [generate_cell_row() for _ in range(rng.choice([0, 5, 20]))],
        }
        for frame_id in range(60)
    ]


def _generate_notifications(rng: Random, bars: list[dict]) -> list[dict]:
    def make_upload_record(row: dict) -> dict:
        key = _maybe_pick_edge_case(
            rng, make_object_key(row["ticker"], row["dt"]), EDGE_CASE_KEYS
        )
        return record(
            key, _maybe_pick_edge_case(rng, "main", [None, "", " ", "Main", "desk"])
        )

    excluded_tickers = ("FLAT", "ABC_ZQ", "MISFILED")
    recent_bars = [
        row
        for row in bars
        if row["dt"] > day(60) and row["ticker"] not in excluded_tickers
    ]
    messages = []
    for message_id, row in enumerate(rng.sample(recent_bars, 500)):
        delay = timedelta(seconds=rng.choice([-1, 0, 0.0015, 300, 301, 3600, 3600.001]))
        message_bars = [row, *rng.choice([[], [], [row], rng.sample(recent_bars, 4)])]
        message = make_message(
            message_id,
            *map(make_upload_record, message_bars),
            sent_at=row["landed_at"] + delay,
        )
        messages.append(
            message
            | {
                "payload": _maybe_pick_edge_case(
                    rng, message["payload"], EDGE_CASE_PAYLOADS
                )
            }
        )
    return messages + rng.sample(messages, 50) + messages[:1] * 250


def _generate_lake_changes(rng: Random, bars: list[dict]) -> list[dict]:
    removed = [
        row for row in bars if row["ticker"] in ("ONCE", "OLD") or row["dt"] == day(30)
    ]
    uploaded = rng.sample(bars, 150) + [
        make_bar(symbol, 90, 3.0) for symbol in [*SYMBOLS, "NEW"]
    ]
    changes = [row | {"removed": True} for row in removed + rng.sample(uploaded, 20)]
    changes += [row | {"removed": False} for row in _corrupt_bars(rng, uploaded)]
    for row in changes:
        row.update(
            change_id=rng.getrandbits(64) - 2**63,
            changed_at=minutes_after_base(rng.randrange(3)),
        )
    return changes


def _generate_refine_requests(rng: Random, changes: list[dict]) -> list[dict]:
    def make_manifest(rows: list[dict]) -> str:
        keys = [
            _maybe_pick_edge_case(
                rng, make_object_key(row["ticker"], row["dt"]), EDGE_CASE_KEYS[1:]
            )
            for row in rows
        ]
        return json.dumps([{"bucket": "main", "key": key} for key in keys])

    excluded_changes = [
        row for row in changes if row["ticker"] in ("ABC_ZQ", "7", "MISFILED")
    ]
    invalid_manifests = [
        None,
        "",
        "[]",
        "not json",
        make_manifest(excluded_changes)[:-1],
        make_manifest(excluded_changes) + "]",
    ]
    manifests = [
        make_manifest([row]) for row in changes if row not in excluded_changes
    ] + invalid_manifests
    requests = [
        {
            "request_id": request_id,
            "requested_at": minutes_after_base(5),
            "manifest": text,
        }
        for request_id, text in enumerate(manifests)
    ]
    return requests + requests[:20]


def _generate_malformed_cells(rng: Random, valid_quote: dict) -> dict:
    return {
        column: _maybe_pick_edge_case(
            rng,
            valid_quote[column],
            EDGE_CASE_DATES if column == "date_text" else EDGE_CASE_NUMBERS,
        )
        for column in TEXT_COLUMN_BY_FIELD.values()
    }


def _maybe_pick_edge_case(rng: Random, default: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.2 else default


def _random_timestamp(rng: Random, first_day: int, last_day: int) -> datetime:
    seconds = rng.randrange((last_day - first_day + 1) * 86400)
    return datetime.combine(day(first_day), time()) + timedelta(seconds=seconds)
