"""Ticker field definitions, table schemas and market constants."""

from typing import NamedTuple


class TickerField(NamedTuple):
    """The column name, JSON key and SQL type of a ticker field."""

    column: str
    json_name: str
    sql_type: str


# Fields of the exchange's 24-hour ticker, in landing file column order. Prices and quantities
# arrive as decimal strings and are only cast when a job needs the numeric value.
TICKER_FIELDS = (
    TickerField("ask_price", "askPrice", "string"),
    TickerField("ask_qty", "askQty", "string"),
    TickerField("bid_price", "bidPrice", "string"),
    TickerField("bid_qty", "bidQty", "string"),
    TickerField("close_time", "closeTime", "bigint"),
    TickerField("trade_count", "count", "bigint"),
    TickerField("first_id", "firstId", "bigint"),
    TickerField("high_price", "highPrice", "string"),
    TickerField("last_id", "lastId", "bigint"),
    TickerField("last_price", "lastPrice", "string"),
    TickerField("last_qty", "lastQty", "string"),
    TickerField("low_price", "lowPrice", "string"),
    TickerField("open_price", "openPrice", "string"),
    TickerField("open_time", "openTime", "bigint"),
    TickerField("prev_close_price", "prevClosePrice", "string"),
    TickerField("price_change", "priceChange", "string"),
    TickerField("price_change_percent", "priceChangePercent", "string"),
    TickerField("quote_volume", "quoteVolume", "string"),
    TickerField("symbol", "symbol", "string"),
    TickerField("volume", "volume", "string"),
    TickerField("weighted_avg_price", "weightedAvgPrice", "string"),
)

TICKER_COLUMNS = tuple(field.column for field in TICKER_FIELDS)
INTEGER_COLUMNS = tuple(
    field.column for field in TICKER_FIELDS if field.sql_type == "bigint"
)
DECIMAL_COLUMNS = tuple(
    column for column in TICKER_COLUMNS if column not in (*INTEGER_COLUMNS, "symbol")
)
METADATA_COLUMNS = ("timestamp_ingestion", "batch_date", "source")
LANDED_COLUMNS = (*TICKER_COLUMNS, *METADATA_COLUMNS)

_TICKER_SCHEMA = ", ".join(
    f"{field.column} {field.sql_type}" for field in TICKER_FIELDS
)

TABLE_SCHEMAS = {
    "tickers": f"batch_id string, {_TICKER_SCHEMA}, timestamp_ingestion timestamp, batch_date string, source string",
    "api_responses": "request_id bigint, run_id bigint, attempt int, sent_at timestamp, http_status int, body string",
    "json_dumps": "dump_id bigint, file_name string, picked_at timestamp, payload string",
    "landed_lines": "folder string, file_name string, line_no bigint, line_text string",
    "pairs": "symbol string, base_asset string, quote_asset string",
    "job_runs": "run_id bigint, started_at timestamp, date_arg string",
}

KPI_SCHEMA = (
    "n_rows bigint, count_cryptos bigint, last_price_min double, last_price_max double, "
    "last_price_avg double, latest_ingestion timestamp"
)
RANKING_SCHEMA = (
    "side string, list_rank int, symbol string, last_price double, quote_volume double"
)

# The batch ID suffix and source label that distinguish a dump batch from a full snapshot.
DUMP_SUFFIX = "_test"
DUMP_SOURCE = "test_response_1_json"

# The row limit for every top-N ranking, and the sort directions of the two volume rankings.
RANKING_SIZE = 20
SORT_DIRECTIONS = ("asc", "desc")

# The currency in which all other assets are valued, and the market's benchmark pair.
COMMON_CURRENCY = "QUVAL"
LEAD_PAIR = "ORVAXQUVAL"
