"""Edge-case input tables. All data, including the corrupted text, is synthetic."""

import base64
import json
import math
import random
from datetime import UTC, datetime
from decimal import Decimal

from tapewatch.functions.epoch import DAY, HOUR, MINUTE, SECOND
from tests.support import to_epoch_micros

SYMBOLS = [
    "HOTUSD",
    "TWINUSD",
    "ECHOUSD",
    "hotusd",
    "PAD USD ",
    "É€USD",
    "007",
    "A/B=C%20+",
    "USDUSD",
    "",
]
ARCHIVE_START = to_epoch_micros("2025-02-26 00:00:00")
LIVE_START = to_epoch_micros("2025-03-03 22:00:00")
SPEED_ITEMS_END = to_epoch_micros("2025-04-03 00:00:00")


def generate_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    trades = _generate_trades(rng)
    return {
        "trades": trades,
        "trade_lines": _generate_trade_lines(rng),
        "feed_messages": _generate_feed_messages(rng),
        "stream_records": _generate_stream_records(rng),
        "live_trades": _generate_live_trades(rng, trades),
        "speed_items": _generate_speed_items(rng),
        "api_probes": _generate_api_probes(rng),
        "markets": [
            (symbol, position // 2)
            for position, symbol in enumerate(
                [*SYMBOLS, "GHOSTUSD", "ZEROUSD", "FLATUSD"]
            )
        ],
        "watch_pairs": [
            (1, "HOTUSD", "TWINUSD"),
            (2, "TWINUSD", "HOTUSD"),
            (3, "HOTUSD", "TWINUSD"),
            (4, "ECHOUSD", "ECHOUSD"),
            (5, "HOTUSD", "GHOSTUSD"),
            (6, "GHOSTUSD", "NOBODY"),
            (7, "FLATUSD", "HOTUSD"),
            (8, "", "É€USD"),
            (9, "TWINUSD", "ECHOUSD"),
        ],
        "default_baselines": [
            ("HOTUSD", 100.0, 400.0, 1e6, 120.0, 80.0),
            ("TWINUSD", 99.0, None, None, None, None),
            ("ECHOUSD", 0.0, 0.0, 0.0, 0.0, 0.0),
            ("É€USD", None, 900.0, 1.0, 2.0, 3.0),
            ("GHOSTUSD", 5.0, 6.0, 7.0, 8.0, None),
            ("ZEROUSD", 3.0, 4.0, 5.0, 6.0, 7.0),
            ("UNLISTED", 1.0, 1.0, 1.0, 1.0, 1.0),
        ],
    }


def _maybe_inject_edge_case(rng, value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.04 else value


def _random_symbol(rng):
    return rng.choice(SYMBOLS[:3] * 3 + SYMBOLS)


def _generate_trades(rng):
    log_prices, log_price = [], 0.0
    for _ in range(6 * DAY // MINUTE + 10):
        log_price += rng.gauss(0, 0.2 if rng.random() < 0.001 else 0.001)
        log_prices.append(log_price)
    rows, last_trade_ids = [], dict.fromkeys(SYMBOLS, -70)

    def add_trade(symbol, trade_id, price, quantity, trade_time):
        quote_quantity = (
            None
            if price is None or quantity is None
            else _maybe_inject_edge_case(rng, price * quantity, 1.0, None)
        )
        rows.append(
            (
                trade_id,
                price,
                quantity,
                quote_quantity,
                trade_time,
                _maybe_inject_edge_case(rng, rng.random() < 0.5, None),
                True,
                symbol,
            )
        )

    for minute in sorted(rng.randrange(len(log_prices) - 10) for _ in range(1500)):
        symbol = _random_symbol(rng)
        for offset in rng.choices(
            [0, 0, 0, 1, SECOND, MINUTE, MINUTE + 1, 5 * MINUTE, 5 * MINUTE + 1], k=3
        ):
            last_trade_ids[symbol] += _maybe_inject_edge_case(
                rng, 1, 0, 2, 3, 64, 10**10
            )
            price = round(
                100
                * math.exp(log_prices[minute + offset // MINUTE] + rng.gauss(0, 0.001)),
                2,
            )
            quantity = round(rng.lognormvariate(math.sin(minute / 300), 1.2), 1)
            trade_time = ARCHIVE_START + minute * MINUTE + offset
            add_trade(
                symbol,
                _maybe_inject_edge_case(rng, last_trade_ids[symbol], None),
                _maybe_inject_edge_case(rng, price, None, 0.0, -1.0),
                _maybe_inject_edge_case(rng, quantity, None, 0.0, -2.0, 80.0),
                _maybe_inject_edge_case(rng, trade_time, None, trade_time // 1000),
            )
    for hour in range(40):
        add_trade("FLATUSD", hour, 0.1, 3.0, ARCHIVE_START + hour * HOUR)
        add_trade(
            "DOUBLINGUSD", hour, 2.0 ** (hour - 30), 1.0, ARCHIVE_START + hour * HOUR
        )
        add_trade("ZEROUSD", hour, 2.5, 0.0, ARCHIVE_START + hour * HOUR)
    add_trade("ONCEUSD", 1, 7000.0, 1.0, ARCHIVE_START + 4 * DAY)
    add_trade("NULLUSD", None, None, None, None)
    add_trade("SKIPUSD", 1, 1.0, 1.0, to_epoch_micros("2024-12-31 23:59:59.999999"))
    add_trade("SKIPUSD", 2, 2.0, 1.0, to_epoch_micros("2025-02-01 00:00:00"))
    add_trade("SKIPUSD", 3, None, 1.0, to_epoch_micros("2099-12-31 00:00:00"))
    # Add skew: many distinct fills at one timestamp, and one duplicated row that makes up a third of the table.
    for fill_index in range(300):
        add_trade(
            "HOTUSD",
            10**12 + fill_index,
            90 + fill_index / 100,
            1.0,
            ARCHIVE_START + DAY,
        )
    rows += [
        (5, 101.5, 2.0, 203.0, ARCHIVE_START + 3 * DAY - 1, True, True, "HOTUSD")
    ] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_trade_lines(rng):
    malformed_lines = [
        "",
        "  ",
        "id,price,qty",
        "#ERR,1,2,2,1740787200000000,True,True",
        "7",
        "節点 " * 3000,
        "," * 30_000,
    ]
    rows = [
        ("BLANKUSD-trades-2025-03.csv", ""),
        ("nodash.csv", "1,2,3,6,1740787200000000,true,FALSE"),
    ]
    for i in range(600):
        trade_time = ARCHIVE_START + rng.randrange(40) * DAY + rng.randrange(3)
        fields = [
            _maybe_inject_edge_case(rng, str(i // 2), "", "1.5", "9" * 20),
            _maybe_inject_edge_case(
                rng,
                f"{rng.uniform(90, 110):.2f}",
                "",
                "n/a",
                "1E+2",
                "NaN",
                "Inf",
                "1e999",
                ".5",
            ),
            _maybe_inject_edge_case(
                rng, f"{rng.uniform(0, 9):.1f}", "", "0", "-1", "2e-3"
            ),
            _maybe_inject_edge_case(rng, "1.0", "?"),
            _maybe_inject_edge_case(
                rng,
                str(trade_time),
                "",
                str(trade_time // 1000),
                "2025-03-01T00:00:00Z",
                "-1",
            ),
            _maybe_inject_edge_case(rng, "True", "FALSE", "1", ""),
            _maybe_inject_edge_case(rng, "True", "true,resent", "True,"),
        ]
        line = _maybe_inject_edge_case(
            rng, ",".join(fields), ",".join(fields[:5]), ",".join(fields[:3])
        )
        rows.append(
            (f"{_random_symbol(rng)}-trades-2025-0{rng.choice('23')}.csv", line)
        )
    rows += [("HOTUSD-trades-2025-03.csv", line) for line in malformed_lines] + rows[
        5:25
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _generate_exchange_trade(rng, time_ms):
    trade = {
        "e": "trade",
        "E": time_ms,
        "s": _maybe_inject_edge_case(rng, _random_symbol(rng), None, 5, ["HOTUSD"]),
        "t": _maybe_inject_edge_case(rng, rng.randrange(1000), 0, "0", "", None, "abc"),
        "p": _maybe_inject_edge_case(
            rng,
            f"{rng.uniform(90, 110):.2f}",
            99.5,
            100,
            "1e2",
            "NaN",
            "1,5",
            "1d",
            True,
            None,
            {},
        ),
        "q": _maybe_inject_edge_case(
            rng, f"{rng.uniform(0, 9):.1f}", 0, "", "Infinity", "1e999", " 2 ", "0x10"
        ),
        "T": _maybe_inject_edge_case(
            rng, time_ms, str(time_ms), time_ms + 0.75, f"{time_ms}.5", True, None
        ),
    }
    trade.pop(_maybe_inject_edge_case(rng, "e", "s", "p", "q", "T", "t"))
    return trade


def _maybe_corrupt_json(rng, text):
    return _maybe_inject_edge_case(
        rng,
        text,
        text[:-1],
        f"{text} x",
        f"{text}]",
        f"{text},1",
        f"[{text}]",
        f" {text}\n",
        "",
        "7",
    )


def _generate_feed_messages(rng):
    rows, now, connection_id = [], LIVE_START, 1
    for i in range(900):
        now += rng.choice(
            [
                0,
                1,
                SECOND,
                5 * SECOND,
                5 * SECOND + 1,
                _maybe_inject_edge_case(rng, SECOND, HOUR, 2 * DAY),
            ]
        )
        connection_id += _maybe_inject_edge_case(rng, 0, 1)
        trade = _generate_exchange_trade(rng, now // 1000)
        body = _maybe_corrupt_json(
            rng,
            json.dumps(
                _maybe_inject_edge_case(
                    rng, {"data": trade}, trade, {"data": None}, {"Data": trade}
                )
            ),
        )
        rows.append(
            (i * 3, connection_id, now, _maybe_inject_edge_case(rng, body, None))
        )
    return rows


def _generate_stream_records(rng):
    rows, now = [], LIVE_START
    field_mapping = {
        "s": "symbol",
        "p": "price",
        "q": "quantity",
        "T": "trade_time",
        "t": "trade_id",
    }
    for i in range(1500):
        now += rng.choice([0, 0, 1, SECOND, 20 * SECOND])
        trade = _generate_exchange_trade(rng, now // 1000)
        record = {
            field_mapping[key]: value
            for key, value in trade.items()
            if key in field_mapping
        }
        mixed_schema_payloads = [
            record | {"data": trade},
            trade | {"data": 1},
            trade | {"symbol": None},
        ]
        payload = _maybe_corrupt_json(
            rng,
            json.dumps(
                _maybe_inject_edge_case(
                    rng,
                    rng.choice([record, {"data": trade}, trade]),
                    *mixed_schema_payloads,
                )
            ),
        )
        data = base64.b64encode(
            _maybe_inject_edge_case(rng, payload.encode(), b"\xff\xfe{}")
        ).decode()
        envelope = {
            "routing_key": "key",
            "data": _maybe_inject_edge_case(
                rng, data, None, f"{data}A", f"*!*!{data}", "===="
            ),
        }
        row = (
            i * 7,
            i // 40,
            rng.randrange(3),
            now,
            _maybe_inject_edge_case(rng, envelope, None),
        )
        rows += [row] * _maybe_inject_edge_case(rng, 1, 2, 30)
    return rows


def _generate_live_trades(rng, trades):
    rows, now = [], LIVE_START
    archived_trades = [
        trade
        for trade in trades
        if trade[4] and LIVE_START - DAY < trade[4] < LIVE_START
    ]
    for i in range(1500):
        now += rng.choice([0, 0, SECOND, 10 * SECOND, 30 * SECOND]) + (
            DAY if i == 900 else 0
        )
        delay = rng.choice([0, 0, 0, SECOND, 4 * MINUTE, 10 * MINUTE])
        delay = _maybe_inject_edge_case(
            rng, delay, 10 * MINUTE + 1000, DAY, DAY + 1000, -SECOND, -3650 * DAY
        )
        record = (
            _maybe_inject_edge_case(rng, _random_symbol(rng), None, "NEWUSD"),
            _maybe_inject_edge_case(
                rng, round(rng.uniform(99, 101), 2), None, 0.0, 900.0
            ),
            _maybe_inject_edge_case(
                rng, round(rng.lognormvariate(0.5, 1), 1), None, 0.0, 500.0
            ),
            _maybe_inject_edge_case(rng, (now - delay) // 1000, None),
            _maybe_inject_edge_case(rng, i, None, 0),
        )
        if rows and rng.random() < 0.15:
            _, symbol, price, _, trade_time, trade_id, _ = rng.choice(rows[-400:])
            record = (symbol, price, 1.5, trade_time, trade_id)
        elif rng.random() < 0.05:
            trade_id, price, quantity, _, trade_time, _, _, symbol = rng.choice(
                archived_trades
            )
            record = (
                symbol,
                price,
                rng.choice([quantity, 1.0]),
                trade_time // 1000,
                trade_id,
            )
        rows.append((i**3, *record, now))
    return rows


def _format_timestamp_randomly(rng, epoch_micros):
    text = datetime.fromtimestamp(epoch_micros // SECOND, UTC).strftime(
        "%Y-%m-%dT%H:%M:%S"
    )
    variants = [
        f"{text}.000123+00:00",
        f"{text}Z",
        f"{text}.5+05:30",
        f"{text}-11:00",
        text,
        "2025-02-30T00:00:00Z",
    ]
    return rng.choice(
        [*variants[:3] * 2, *variants, "", "N/A", str(epoch_micros // 1000), None]
    )


def _generate_speed_items(rng):
    items = {}
    for _ in range(900):
        symbol = _maybe_inject_edge_case(
            rng, _random_symbol(rng), "ZEROUSD", "UNLISTED"
        )
        event_time = SPEED_ITEMS_END - rng.randrange(1500) * MINUTE
        amounts = [rng.uniform(95, 105), rng.uniform(0, 9), rng.randrange(600) + 0.005]
        items[symbol, event_time] = (
            symbol,
            event_time // 1000,
            *[
                None if rng.random() < 0.2 else Decimal(f"{amount:.8f}")
                for amount in amounts
            ],
            _format_timestamp_randomly(rng, event_time),
            _maybe_inject_edge_case(
                rng,
                (event_time + DAY) // SECOND,
                None,
                (SPEED_ITEMS_END + MINUTE) // SECOND,
            ),
            _maybe_inject_edge_case(rng, "17", None),
        )
    return list(items.values())


def _generate_api_probes(rng):
    rows = []
    for i in range(200):
        finished_at = LIVE_START + rng.randrange(-100, 7000) * SECOND
        ticker = [
            _maybe_inject_edge_case(
                rng,
                {"timestamp": _format_timestamp_randomly(rng, finished_at - SECOND)},
                {},
                5,
                None,
            )
            for _ in range(4)
        ]
        body = _maybe_corrupt_json(
            rng,
            json.dumps(
                {"live_ticker": _maybe_inject_edge_case(rng, ticker, [], None, "down")}
            ),
        )
        response_time = (
            None
            if i < 10
            else _maybe_inject_edge_case(rng, rng.uniform(100, 900), None, 0.0)
        )
        rows.append(
            (
                i,
                i // 10,
                finished_at,
                response_time,
                _maybe_inject_edge_case(rng, body, None, "<html>"),
                None,
            )
        )
    return rows
