"""DuckDB SQL fragments for the core operators, shared by the `sql` modules of the other packages.

Those queries are reference implementations, written for clarity rather than scale. The tests compare
the Spark results against them. Timestamps are returned in UTC without a time zone.
"""

from quotemill.schema import (
    DECIMAL_COLUMNS,
    TICKER_FIELDS,
    INTEGER_COLUMNS,
    LANDED_COLUMNS,
)


def number(text: str) -> str:
    """Cast a decimal string to a double, or null if it is invalid."""
    return f"(try_cast(trim({text}) AS double) + 0)"


def finite_double(text: str) -> str:
    """Cast a decimal string to a double, or null if it is invalid, NaN or infinite."""
    return f"(CASE WHEN isfinite({number(text)}) THEN {number(text)} END)"


def epoch_period(value: str, period_length: int) -> str:
    """Return the number of whole periods since the epoch."""
    return f"floor(({value}) / {period_length})::bigint"


def utc_timestamp(timestamp: str) -> str:
    """Convert a timestamp to UTC without a time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def batch_id_at(timestamp: str) -> str:
    """Format a snapshot's timestamp as its batch ID."""
    return f"strftime({utc_timestamp(timestamp)}, '%Y%m%d_%H%M%S')"


def payload_status(text: str) -> str:
    """Validate a JSON payload, returning `accepted` or the first rejection reason."""
    return f"""CASE WHEN {text} IS NULL THEN 'unreadable'
        WHEN NOT json_valid({text}) THEN 'bad_json'
        WHEN json_type({text}) != 'ARRAY' THEN 'not_array'
        WHEN json_array_length({text}) = 0 THEN 'empty_array'
        WHEN list_distinct(json_type({text}, '$[*]')) != ['OBJECT'] THEN 'bad_element'
        ELSE 'accepted' END"""


def volume_rankings(table: str, partition_keys: str, columns: str) -> str:
    """Select the top and bottom 20 rows by quote volume. `partition_keys` must be empty or end in a comma."""
    return " UNION ALL ".join(f"""(SELECT {partition_keys} '{side}' AS side,
                    row_number() OVER (PARTITION BY {partition_keys} side
                        ORDER BY quote_volume {side}, symbol NULLS FIRST, last_price)::int AS list_rank,
                    {columns}
             FROM {table} WHERE last_price != 0 AND quote_volume IS NOT NULL
             QUALIFY list_rank <= 20)""" for side in ("asc", "desc"))


HOUR = epoch_period("close_time", 3_600_000)
HOUR_START = "make_timestamp(hour * 3600000000) AS hour_start"
TRADE_DATE = "epoch_ms(close_time)::date AS trade_date"
IS_SNAPSHOT = "NOT ends_with(batch_id, '_test')"
IS_BATCH_FOLDER = "regexp_full_match(folder, '[0-9]{8}_[0-9]{6}(_test)?')"
IS_DATA_LINE = "line_no > 1 AND line_text != ''"

KPIS = f"""count(*) AS n_rows, count(DISTINCT symbol) AS count_cryptos,
    min(last_price) FILTER (last_price != 0) AS last_price_min, max(last_price) AS last_price_max,
    avg(last_price) FILTER (last_price != 0) AS last_price_avg,
    {utc_timestamp("max(timestamp_ingestion)")} AS latest_ingestion"""

METRICS = f"""metrics AS (
    SELECT * REPLACE ({number("last_price")} AS last_price, {number("quote_volume")} AS quote_volume,
                      {utc_timestamp("timestamp_ingestion")} AS timestamp_ingestion)
    FROM tickers)"""

FINITE = f"""finite AS (
    SELECT * REPLACE ({", ".join(f"{finite_double(column)} AS {column}" for column in DECIMAL_COLUMNS)}) FROM tickers)"""

CALENDAR = f"""calendar AS (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS n
    FROM (SELECT DISTINCT batch_id FROM tickers WHERE {IS_SNAPSHOT}))"""

SNAPSHOT_PRICES = f"""{FINITE}, {CALENDAR}, prices AS (
    SELECT batch_id, n, symbol, max(last_price) AS price FROM finite JOIN calendar USING (batch_id)
    WHERE symbol IS NOT NULL AND last_price > 0 GROUP BY ALL)"""

READINGS = f"""{FINITE}, readings AS (
    FROM finite WHERE symbol IS NOT NULL AND close_time IS NOT NULL AND last_price > 0)"""

POINTS = f"""{READINGS}, points AS (
    SELECT symbol, close_time, max(last_price) AS price FROM readings GROUP BY ALL)"""

CLOSES = f"""{POINTS}, closes AS (
    SELECT symbol, {HOUR} AS hour, arg_max(price, close_time) AS close_price FROM points GROUP BY ALL)"""

RETURNS = f"""{CLOSES}, returns AS (
    SELECT a.symbol, a.hour, ln(a.close_price / b.close_price) AS r
    FROM closes a JOIN closes b ON a.symbol = b.symbol AND a.hour = b.hour + 1)"""

TRADES = f"""counters AS (
    SELECT symbol, {HOUR} AS hour, max(last_id) AS counter FROM tickers WHERE last_id >= 0 GROUP BY ALL),
trades AS (
    SELECT a.symbol, a.hour, a.counter - b.counter AS trades
    FROM counters a JOIN counters b ON a.symbol = b.symbol AND a.hour = b.hour + 1
    WHERE a.counter >= b.counter)"""

ATTEMPTS = """attempts AS (
    SELECT DISTINCT *, coalesce(http_status = 200 AND json_valid(body), false) AS good FROM api_responses)"""


def _members(blank_is_null: bool) -> str:
    def extract_field(name: str, sql_type: str) -> str:
        if sql_type == "string":
            return (
                f"nullif(item ->> '{name}', '')"
                if blank_is_null
                else f"(item ->> '{name}')"
            )
        is_integer = f"json_type(item, '{name}') IN ('BIGINT', 'UBIGINT')"
        return f"CASE WHEN {is_integer} THEN try_cast(item ->> '{name}' AS bigint) END"

    return ", ".join(
        f"{extract_field(f.json_name, f.sql_type)} AS {f.column}" for f in TICKER_FIELDS
    )


def _json_items(text: str) -> str:
    """Unnest a valid JSON payload, quoting numeric `lastPrice` values first so DuckDB does not reformat them."""
    quoted = rf"""regexp_replace({text}, '("lastPrice":\s*)(-?[0-9][0-9.eE+-]*)', '\1"\2"', 'g')"""
    return f"unnest(json_extract(CASE WHEN {payload_status(text)} = 'accepted' THEN {quoted} END, '$[*]'))"


FETCHED = f"""{ATTEMPTS}, answers AS (
    FROM attempts WHERE good QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id)),
fetched AS (
    SELECT run_id, {_members(blank_is_null=True)} FROM (SELECT run_id, {_json_items("body")} AS item FROM answers))"""

DUMPS = rf"""dumps AS (
    SELECT *, {payload_status("text")} AS payload_status
    FROM (SELECT *, regexp_replace(regexp_replace(payload, '\s+$', ''), '%$', '') AS text FROM json_dumps)),
dump_items AS (SELECT dump_id, picked_at, {_json_items("text")} AS item FROM dumps),
dump_records AS (SELECT dump_id, picked_at, {_members(blank_is_null=False)} FROM dump_items),
landed_records AS (SELECT picked_at, {_members(blank_is_null=True)} FROM dump_items)"""

LINES = """lines AS (
    SELECT *, [nullif(CASE WHEN starts_with(cell, '"')
                           THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
                           ELSE cell END, '')
               FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS cells
    FROM landed_lines)"""


def cell(column: str) -> str:
    """Return the raw string value of a landed column from the `cells` array of `LINES`."""
    return f"cells[{LANDED_COLUMNS.index(column) + 1}]"


def typed_cell(column: str) -> str:
    """Cast a landed column to its schema type, or null if it is invalid."""
    if column == "timestamp_ingestion":
        return f"try_strptime({cell(column)}, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])"
    if column in INTEGER_COLUMNS:
        return f"try_cast(regexp_extract({cell(column)}, '^[+-]?[0-9]+$') AS bigint)"
    return cell(column)


LANDED = f"""{LINES}, landed AS (
    SELECT folder AS batch_id, {", ".join(f"{typed_cell(column)} AS {column}" for column in LANDED_COLUMNS)}
    FROM lines WHERE {IS_BATCH_FOLDER} AND {IS_DATA_LINE})"""
