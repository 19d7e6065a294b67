"""Explicit input schemas. Schema inference is never used."""

# Fields of a raw archive line, in file order. trade_time is in epoch microseconds.
TRADE_FILE_SCHEMA = (
    "trade_id bigint, price double, quantity double, quote_quantity double, trade_time bigint, "
    "is_buyer_maker boolean, is_best_match boolean"
)

# Trade record published by the ingestion layer. trade_time is in epoch milliseconds.
TRADE_RECORD_SCHEMA = "symbol string, price double, quantity double, trade_time bigint"

TRADES_SCHEMA = f"{TRADE_FILE_SCHEMA}, symbol string"
TRADE_LINES_SCHEMA = "line_id bigint, file_name string, line string"
FEED_MESSAGES_SCHEMA = (
    "message_id bigint, connection_no int, received_at timestamp, body string"
)
STREAM_RECORDS_SCHEMA = "seq_no bigint, batch_id bigint, shard int, arrived_at timestamp, kinesis struct<routing_key: string, data: string>"
LIVE_TRADES_SCHEMA = (
    f"seq_no bigint, {TRADE_RECORD_SCHEMA}, trade_id bigint, arrived_at timestamp"
)
SPEED_ITEMS_SCHEMA = (
    "symbol string, trade_time bigint, price decimal(28,8), quantity decimal(28,8), volume_usd decimal(28,8), "
    "updated_at string, ttl bigint, trade_id string"
)
API_PROBES_SCHEMA = "probe_id bigint, run_id bigint, finished_at timestamp, response_ms double, body string, failure string"
MARKETS_SCHEMA = "symbol string, list_pos int"
WATCH_PAIRS_SCHEMA = "pair_id bigint, coin_a string, coin_b string"
DEFAULT_BASELINES_SCHEMA = "symbol string, vwap double, average_trade_value double, monthly_volume double, high double, low double"

TABLES = {
    "trades": TRADES_SCHEMA,
    "trade_lines": TRADE_LINES_SCHEMA,
    "feed_messages": FEED_MESSAGES_SCHEMA,
    "stream_records": STREAM_RECORDS_SCHEMA,
    "live_trades": LIVE_TRADES_SCHEMA,
    "speed_items": SPEED_ITEMS_SCHEMA,
    "api_probes": API_PROBES_SCHEMA,
    "markets": MARKETS_SCHEMA,
    "watch_pairs": WATCH_PAIRS_SCHEMA,
    "default_baselines": DEFAULT_BASELINES_SCHEMA,
}
