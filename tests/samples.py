"""Generate a small dataset with many ties, duplicates, boundary values and invalid values.

All data is synthetic, including the corrupted lines and payloads.
"""

import json
from datetime import date, timedelta
from math import inf, nan
from random import Random

from tests.support import at, write_inputs

LISTED_SYMBOLS = [
    "AAA",
    "AAB",
    "B&B",
    "C#1",
    "DDD-X",
    "ÉCU",
    "FLAT",
    "GG",
    "LATE",
    "NOBARS",
    "STEADY",
]
UNLISTED_SYMBOLS = [
    "",
    "aaa",
    " AAB ",
    "AA",
    "AAAA",
    "écu",
    "ECU",
    "G",
    "ZZZZZZZZZZZZ",
    "A\N{ROCKET}A",
]
GAPS_MICROS = [
    0,
    0,
    0,
    1,
    1_000_000,
    20_000_000,
    60_000_000,
    60_000_001,
    300_000_000,
    300_000_001,
]

TIME_TEXTS = [
    "2025-03-24",
    "2025-03-24 04:01",
    "2025-03-24T04:01Z",
    "2025-03-24T04:01+05:30",
    "2025-03-24T04:01:02.1",
    "2025-03-24 04:01:02.123456789Z",
    "2025-03-24T23:59:59.9999999-23:59",
    "2025-03-09T02:30:00",
    "2024-02-29T00:00:00-00:30",
    "1969-12-31T23:59:59.5Z",
    "9999-12-31",
    "2025-02-29",
    "2025-13-01",
    "0000-01-01",
    "2025-03-24T24:00:00",
    "2025-03-24T04:01:60",
    "2025-03-24T04",
    "2025-03-24Z",
    "2025-03-24T04:01:02.",
    "2025-03-24T04:01:02+0530",
    "2025-03-24T04:01:02+24:00",
    "2025-03-24t04:01:02",
    "2025-3-24",
    "2025",
    "04:01:02",
    "now",
    "",
]
PRICE_TEXTS = [
    "10",
    "+10.50",
    "10.",
    ".5",
    "1e2",
    "1.5E-1",
    "0",
    "-0.0",
    "-3",
    "1e999",
    "1e-999",
    "NaN",
    "inf",
    "Infinity",
    "10d",
    "10f",
    "0x1p3",
    "1_0",
    "1.2.3",
    ".",
    "e5",
    "",
    "\N{DEVANAGARI DIGIT ONE}",
]
VOLUME_TEXTS = [
    "0",
    "+7",
    "007",
    "-1",
    "-0",
    "5000000000",
    "9223372036854775808",
    "-9223372036854775808",
    "1.0",
    "1e3",
    "7L",
    "1_0",
    "+",
    "",
    "\N{DEVANAGARI DIGIT ONE}",
]
JSON_VALUES = [
    "null",
    "true",
    "[1]",
    '{"a":1}',
    "12",
    "-7.9",
    "0.5",
    "1e3",
    "1.5e300",
    "9223372036854775808",
    "-9223372036854775808",
    "NaN",
    "-Infinity",
    "01",
    "'1'",
    '"\\u0031"',
    '"a\\"b\\\\"',
]
RAW_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xff\xfe",
    b'{"symbol":"\xc3","price":1}',
    b"\xed\xa0\x80",
    b"null",
    b"7",
    b'"text"',
    b"[]",
    b"{}",
    b"{",
    b"heartbeat",
    b'[{"symbol":"AAA","price":1}]',
    b'{"symbol":"AAA","price":1} x',
    b'{"symbol":"AAA","price":1}]',
    b'{"symbol":"AAA","price":1,}',
    b'{"symbol":"AAA","price":1},{"seal":1}] x',
    b'{"symbol":"AAA","price":1}{}',
    b"1,2",
    b'\xef\xbb\xbf{"symbol":"AAA","price":1}',
    b' \n{"symbol":"AAA",\r\n"price":1}\t',
    b'{"symbol":"AAA","price":1,"note":"a\tb"}',
    b'{"symbol":"AAA","price":1/* cheap */}',
    b'{"Symbol":"AAA","price":1}',
    b'{"symbol":"AAA","last":{"price":1}}',
    b'{"s\\u0079mbol":null,"price":1}',
    b'{"symbol":"AAA","price":1,"seal":"x","":0}',
    b'{"symbol":"AAA","price":1,"price":null}',
    b'{"symbol":"X","price":null,"price":2,"symbol":"Y"}',
    b'{"symbol":"AAA","price":1,"volume":"1.5","volume":2.5}',
    b'{"symbol":"AAA","price":1,"volume":2.5,"volume":"1.5"}',
    b'{"symbol":"AAA","price":1,"route":{"volume":null,"volume":3}}',
]


def write_empty_data(data_dir):
    return write_inputs(data_dir)


def write_edge_case_data(data_dir, seed=7):
    rng = Random(seed)
    sessions = _generate_sessions()
    silver = _generate_silver_ticks(rng)
    bronze = _add_corrupted_ticks(
        rng, _ticks(rng, ["2025-03-18", "2025-03-20", "2025-03-24"])
    )
    bronze += [(*row[:5], "feed") for row in rng.sample(silver, 300)]
    messages = _generate_messages(rng, bronze)
    return write_inputs(
        data_dir,
        trading_days=sessions,
        listed_symbols=_generate_listed_symbols(),
        silver_ticks=silver,
        bronze_ticks=bronze,
        gold_bars=_generate_gold_bars(
            rng, [day for day, _, _ in sessions if day <= date(2025, 2, 18)]
        ),
        corporate_actions=_generate_corporate_actions(rng),
        csv_lines=_generate_vendor_lines(rng, silver),
        tick_messages=messages,
        tick_reviews=[
            (review_id, *tick, rng.choice([True, False, False, None]))
            for review_id, tick in enumerate(rng.sample(bronze, 80))
        ],
    )


def _generate_sessions():
    days = (date(2024, 7, 1) + timedelta(offset) for offset in range(270))
    close_overrides = {
        date(2025, 3, 11): "05:52:30",
        date(2025, 3, 4): "03:45",
        date(2025, 3, 5): "01:00",
    }
    return [
        (day, at(f"{day} 03:45"), at(f"{day} {close_overrides.get(day, '10:00')}"))
        for day in days
        if day.weekday() < 5
    ]


def _generate_listed_symbols():
    listing_dates = {"LATE": date(2024, 11, 3), "NOBARS": None, "GG": date(2030, 1, 1)}
    return [
        (
            symbol,
            [None, "metals", "unknown", "metals", "metals"][index % 5],
            None if symbol == "GG" else index % 2,
            listing_dates.get(symbol, date(2020, 1, 1)),
        )
        for index, symbol in enumerate(LISTED_SYMBOLS)
    ]


def _ticks(rng, days):
    ticks = []
    for day in days:
        for symbol in [
            "AAA",
            "AAA",
            *rng.sample(LISTED_SYMBOLS, 3),
            *rng.sample(UNLISTED_SYMBOLS, 3),
        ]:
            timestamp = at(f"{day} {rng.choice(['03:40', '03:45', '09:45', '23:50'])}")
            price, exchange = 100.0, "NSE"
            for _ in range(rng.choice([1, 4, 30, 90]) + 40 * (symbol == "AAA")):
                timestamp += timedelta(microseconds=rng.choice(GAPS_MICROS))
                price = round(
                    price + rng.choice([0, 0, 0, 0, 0, 0.05, -0.05, 0.3, -0.3]), 2
                )
                exchange = rng.choice([exchange] * 6 + ["NSE", "BSE"])
                reported_price = price * rng.choice([1] * 40 + [0.5, 1.07, 1.125])
                volume = rng.choice([0, 1, 100, 100, 7_000, 25_000, 50_000, 120_001])
                tick = (
                    timestamp,
                    symbol,
                    reported_price,
                    volume,
                    exchange,
                    rng.choice(["elm", "elm", ""]),
                )
                ticks += [tick] * rng.choice([1] * 12 + [2, 23])
    return ticks


def _add_corrupted_ticks(rng, ticks):
    corruptions = [(column, None) for column in range(6)]
    corruptions += [(2, price) for price in (0.0, -0.0, -1.0, nan, inf, -inf)]
    corruptions += [(3, -5), (3, 2**40), (4, "nse"), (4, "unknown")]
    corrupted_ticks = []
    for column, value in corruptions * 3:
        tick = list(rng.choice(ticks))
        tick[column] = value
        corrupted_ticks += [tuple(tick)] * rng.choice([1, 2])
    return ticks + corrupted_ticks


def _generate_silver_ticks(rng):
    days = ["2025-02-17", "2025-02-28", "2025-03-09", "2025-03-11", "2025-03-20"]
    load_times = [
        None,
        at("2025-03-01 03:30"),
        at("2025-03-12 00:00"),
        at("2025-03-22 03:30"),
    ]
    default_load_times = {}
    rows = []
    for tick in _add_corrupted_ticks(rng, _ticks(rng, days)):
        load_time = default_load_times.setdefault(
            (tick[0] and tick[0].date(), tick[1]), rng.choice(load_times)
        )
        rows.append((*tick, rng.choice([load_time] * 20 + load_times)))
    rng.shuffle(rows)
    return rows


def _generate_gold_bars(rng, days):
    market_returns = {day: rng.gauss(0, 0.02) for day in days}
    bars = []
    for symbol in [*LISTED_SYMBOLS, "aaa", ""]:
        close = 64.0
        volatility = rng.choice([0.005, 0.015, 0.04])
        for day in {"NOBARS": [], "LATE": days[-61:], "": days[5:6]}.get(symbol, days):
            daily_return = rng.choice(
                [market_returns[day] + rng.gauss(0, volatility)] * 40
                + [0, 0, -0.5, 0.25]
            )
            close = {"FLAT": close, "STEADY": close + 1}.get(
                symbol, round(close * (1 + daily_return), 2)
            )
            volume = rng.choice([0, 900, 1_000, 1_000, 1_100, 3_000, 3_001, 20_000])
            if symbol in ("LATE", "") or rng.random() > 0.05:
                bars.append(
                    (
                        day,
                        symbol,
                        close,
                        close + rng.choice([0, 1]),
                        close,
                        close,
                        volume,
                    )
                )
    bars += [(date(2023, 8, day), "AAA", 50.0, 500.0, 5.0, 50.0, 1) for day in (1, 2)]
    corruptions = [(column, None) for column in range(7)]
    corruptions += [
        (2, nan),
        (2, 1e6),
        (3, inf),
        (3, 0.01),
        (4, 0.0),
        (5, -1.0),
        (6, -1),
        (6, 10**6),
    ]
    for column, value in corruptions * 3:
        bar = list(rng.choice(bars))
        bar[column] = value
        bars.append(tuple(bar))
    return bars + rng.sample(bars, 60) + [bars[0]] * 50


def _generate_corporate_actions(rng):
    days = [
        None,
        date(2020, 1, 1),
        date(2025, 2, 18),
        date(2025, 2, 19),
        date(2024, 9, 7),
    ]
    days += [date(2024, 9, 9), date(2024, 7, 1), date(2024, 12, 11)]
    actions = [
        (
            rng.choice(["AAA", "AAB", "LATE", "aaa", "NOBARS", None]),
            rng.choice(days),
            rng.choice([None, None, 2.0, 0.5, 0.0, -2.0, nan, inf]),
            rng.choice([None, None, 1.5, 0.0, -1.0, 1e6, nan]),
        )
        for _ in range(80)
    ]
    return [
        (action_id, *action) for action_id, action in enumerate(actions + actions[:20])
    ]


def _generate_vendor_lines(rng, silver):
    def to_csv_line(tick):
        return ",".join([f"{tick[0]:%Y-%m-%d %H:%M:%S.%f}", *map(str, tick[1:6])])

    header = "timestamp,symbol,price,volume,exchange,data_source"
    valid_line = "2025-03-24 04:00:00,AAA,10,1,NSE,elm"
    edge_cases = [f"{text},AAA,10,1,NSE,elm" for text in TIME_TEXTS]
    edge_cases += [f"2025-03-24,AAB,{text},1,BSE,elm" for text in PRICE_TEXTS]
    edge_cases += [f"2025-03-24,GG,1,{text},BSE,elm" for text in VOLUME_TEXTS]
    edge_cases += [
        "",
        " ",
        ",,,,,",
        "a,b,c,d,e",
        header,
        f" {header}",
        "timestamps",
        "x,zzz,-1,-1,x,",
    ]
    edge_cases += [
        f"{valid_line},extra,",
        f"{valid_line}\r",
        f"{valid_line}\rmore",
        valid_line.replace("AAA", '"AAA"'),
    ]
    edge_cases += [
        valid_line.replace(",", f"{space},{space}")
        for space in "\t \xa0\x85\N{IDEOGRAPHIC SPACE}"
    ]
    new_lines = sorted(
        {
            to_csv_line(tick)
            for tick in _ticks(rng, ["2025-03-24"])
            if tick[1] in LISTED_SYMBOLS
        }
    )
    corrections = [
        (*row[:2], 77.0, *row[3:6]) for row in rng.sample(silver, 60) if row[0]
    ]
    files = {
        "a odd+50%.csv": edge_cases,
        "_b/é=1.csv": [f"\N{BYTE ORDER MARK}{valid_line}"],
        "c.csv": [header, *new_lines[:40], valid_line],
        "c_again.csv": [valid_line, *reversed(new_lines[:40]), *new_lines[:5]],
        "c_once_more.csv": [*new_lines[:40], valid_line.replace("10", "1e1")],
        "d_half.csv": new_lines[30:50],
        "d_under_half.csv": [*new_lines[:9], *new_lines[50:60]],
        "e_rest.csv": [*new_lines[45:], valid_line],
        "f_one.csv": [valid_line],
        "": [valid_line.replace("AAA", "GG")],
        "g_headers.csv": [header, header],
        "h_corrections.csv": [to_csv_line(tick) for tick in corrections],
        "i_corrections.csv": [
            to_csv_line((*tick[:2], 78.0, *tick[3:])) for tick in corrections[:20]
        ],
    }
    return [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def _generate_messages(rng, bronze):
    keys = ["timestamp", "symbol", "price", "volume", "exchange", "data_source"]
    delays = [0, 1, 1, 2, 30, 200, -200, 600, -600, 600.000001, -600.000001, 200_000]
    recent_ticks = [tick for tick in bronze if tick[0] and tick[0] > at("2025-03-18")]
    deliveries = []
    for tick in _ticks(rng, ["2025-03-24", "2025-03-25"]) + rng.sample(
        recent_ticks, 150
    ):
        payload = json.dumps(dict(zip(keys, (tick[0].isoformat(), *tick[1:]))))
        deliveries.append(
            (tick[0] + timedelta(seconds=rng.choice(delays)), payload.encode())
        )

    def build_payload(key, value):
        fields = dict(
            zip(keys, ['"2025-03-24T04:01:00Z"', '"AAA"', "10", "1", '"NSE"', '"odd"'])
        )
        entries = ", ".join(
            f'"{name}": {text}' for name, text in {**fields, key: value}.items()
        )
        return f"{{{entries}}}".encode()

    edge_cases = RAW_PAYLOADS + [
        build_payload(key, value) for key in keys[2:4] for value in JSON_VALUES
    ]
    edge_cases += [
        build_payload(key, value)
        for key in keys[:2] + keys[4:]
        for value in JSON_VALUES[:6]
    ]
    for key, texts in (
        ("timestamp", TIME_TEXTS),
        ("price", PRICE_TEXTS),
        ("volume", VOLUME_TEXTS),
    ):
        edge_cases += [
            build_payload(key, json.dumps(text)) for text in [*texts, f"{texts[0]}\n"]
        ]
    deliveries += [(at("2025-03-24 04:02"), payload) for payload in edge_cases]

    rng.shuffle(deliveries)
    messages = [(2**60 + index, *delivery) for index, delivery in enumerate(deliveries)]
    return messages + rng.sample(messages, 100) + [messages[0]] * 30
