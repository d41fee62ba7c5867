"""DuckDB reference queries that compute each job's expected output from the stored tables."""

from quotemill.operators import sql
from quotemill.schema import DECIMAL_COLUMNS, DUMP_SOURCE, LANDED_COLUMNS

LANDED_SNAPSHOTS = f"""
WITH {sql.FETCHED}
SELECT {sql.batch_id_at("started_at")} AS batch_id, fetched.* EXCLUDE (run_id),
       {sql.utc_timestamp("started_at")} AS timestamp_ingestion,
       strftime(timestamp_ingestion, '%Y-%m-%d') AS batch_date
FROM fetched JOIN job_runs USING (run_id)"""

LANDED_DUMPS = f"""
WITH {sql.DUMPS}
SELECT {sql.batch_id_at("picked_at")} || '_test' AS batch_id, * EXCLUDE (picked_at),
       {sql.utc_timestamp("picked_at")} AS timestamp_ingestion,
       strftime(timestamp_ingestion, '%Y-%m-%d') AS batch_date, '{DUMP_SOURCE}' AS source
FROM landed_records"""

_NUMERIC_CASTS = f"{sql.number('last_price')} AS last_price, {sql.number('quote_volume')} AS quote_volume"
_LIST_COLUMNS = "symbol, last_price, quote_volume"

LATEST_BATCH_REPORT = f"""
WITH {sql.LANDED},
newest AS (SELECT max(folder) AS batch_id FROM landed_lines WHERE {sql.IS_BATCH_FOLDER}),
batch AS (SELECT * REPLACE ({_NUMERIC_CASTS}) FROM landed JOIN newest USING (batch_id))
SELECT batch_id, 'top_' || side AS target, list_rank, {_LIST_COLUMNS}
FROM ({sql.volume_rankings("batch", "batch_id,", _LIST_COLUMNS)})
UNION ALL BY NAME
SELECT (FROM newest) AS batch_id, 'stats' AS target, 1 AS list_rank, * EXCLUDE (n_rows)
FROM (SELECT {sql.KPIS} FROM batch)"""

_RUN_METRICS = f"""{sql.FETCHED}, run_metrics AS (
    SELECT run_id, symbol, {_NUMERIC_CASTS}, started_at AS timestamp_ingestion,
           {sql.batch_id_at("started_at")} AS batch_id, nullif(date_arg, '') AS created_at
    FROM fetched JOIN job_runs USING (run_id))"""

RUN_OUTCOMES = f"""
WITH {_RUN_METRICS},
records AS (SELECT run_id, batch_id, {sql.KPIS}, created_at FROM run_metrics GROUP BY ALL)
SELECT run_id, IF(n_rows IS NULL, 'ingest_failed', 'completed') AS status, records.* EXCLUDE (run_id)
FROM job_runs LEFT JOIN records USING (run_id) WHERE run_id IN (SELECT run_id FROM api_responses)"""

RUN_LISTS = f"WITH {_RUN_METRICS} {sql.volume_rankings('run_metrics', 'run_id,', _LIST_COLUMNS)}"

KPI_HISTORY = (
    f"WITH {sql.METRICS} SELECT batch_id, {sql.KPIS} FROM metrics GROUP BY batch_id"
)

KPI_DOCUMENTS = f"""
SELECT * EXCLUDE (n_rows, latest_ingestion),
       replace(strftime(latest_ingestion, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS "current_timestamp",
       NULL::varchar AS created_at
FROM ({KPI_HISTORY})"""

LIST_HISTORY = (
    f"WITH {sql.METRICS} {sql.volume_rankings('metrics', 'batch_id,', _LIST_COLUMNS)}"
)

LIST_DOCUMENTS = f"""
SELECT side, batch_id, list_rank, symbol, last_price AS lastPrice, quote_volume AS quoteVolume FROM ({LIST_HISTORY})"""

_PARSED_COLUMNS = {
    column: (
        sql.finite_double(sql.cell(column))
        if column in DECIMAL_COLUMNS
        else sql.typed_cell(column)
    )
    for column in LANDED_COLUMNS
}

VALID_LINES = f"""
WITH {sql.LINES}
SELECT folder AS batch_id, file_name, line_no,
       {", ".join(f"{value} AS {column}" for column, value in _PARSED_COLUMNS.items())}
FROM lines
WHERE {sql.IS_BATCH_FOLDER} AND {sql.IS_DATA_LINE} AND len(cells) IN (23, 24)
  AND {" AND ".join(f"({sql.cell(column)} IS NULL OR {column} IS NOT NULL)" for column in _PARSED_COLUMNS)}"""

HISTORY_AFTER_LOAD = f"""
WITH {sql.LANDED}, afterwards AS (
    SELECT batch_id, symbol, close_time, 'kept' AS outcome
    FROM tickers WHERE batch_id NOT IN (SELECT batch_id FROM landed)
    UNION ALL
    SELECT batch_id, symbol, close_time, IF(batch_id IN (SELECT batch_id FROM tickers), 'replaced', 'added')
    FROM landed)
SELECT batch_id, outcome, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
       max(close_time) AS max_close_time
FROM afterwards GROUP BY ALL"""

FULL_HISTORY = f"SELECT * REPLACE ({sql.utc_timestamp('timestamp_ingestion')} AS timestamp_ingestion) FROM tickers"

_TEXT_COLUMNS = (*DECIMAL_COLUMNS, "symbol", "batch_date", "source")

HISTORY_CSV_ROUND_TRIP = f"""
SELECT * REPLACE ({", ".join(f"nullif({column}, '') AS {column}" for column in _TEXT_COLUMNS)})
FROM ({FULL_HISTORY})"""

HISTORY_INFERRED_SCHEMA = f"""
SELECT {", ".join(sorted(("batch_id", *LANDED_COLUMNS)))}
FROM (SELECT * REPLACE (strftime(timestamp_ingestion, '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp_ingestion)
      FROM ({FULL_HISTORY}))"""

ROW_COUNT_RECONCILIATION = "SELECT batch_id, count(*) AS n_source, count(*) AS n_stored FROM tickers GROUP BY ALL"

COMPACTED_HISTORY = f"""
WITH dated AS (
    SELECT left(batch_id, 8) AS batch_day, *, dense_rank() OVER (ORDER BY batch_day DESC) AS age
    FROM ({FULL_HISTORY})),
kept AS (
    FROM dated WHERE age <= 2
    UNION ALL
    SELECT DISTINCT * FROM dated WHERE age > 2
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY batch_day, symbol))
SELECT batch_day, batch_id, symbol, close_time, last_price, quote_volume, timestamp_ingestion FROM kept"""

DAY_DOCUMENTS = f"""
WITH {sql.CLOSES}, timed AS (SELECT *, {sql.HOUR_START} FROM closes)
SELECT symbol, hour_start::date AS trade_date, base_asset, quote_asset,
       list(hour(hour_start)::int ORDER BY hour) AS close_hours, list(close_price ORDER BY hour) AS closes
FROM timed LEFT JOIN pairs USING (symbol) GROUP BY ALL"""

CURRENT_TICKERS = f"""
WITH {sql.METRICS}
SELECT symbol, batch_id, close_time, last_price, quote_volume,
       min(batch_id) OVER (PARTITION BY symbol) AS first_batch_id,
       max(batch_id) OVER (PARTITION BY symbol) AS last_batch_id
FROM metrics WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY close_time DESC NULLS LAST, batch_id DESC,
                           last_price DESC NULLS LAST, quote_volume DESC NULLS LAST) = 1"""

PRICE_VERSIONS = f"""
WITH {sql.SNAPSHOT_PRICES},
flagged AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY symbol ORDER BY n) AS is_new FROM prices),
versioned AS (SELECT *, sum(is_new::int) OVER (PARTITION BY symbol ORDER BY n)::int AS version_no FROM flagged)
SELECT symbol, version_no, price AS last_price, min(batch_id) AS valid_from,
       lead(min(batch_id)) OVER (PARTITION BY symbol ORDER BY version_no) AS valid_to, count(*) AS n_snapshots
FROM versioned GROUP BY symbol, version_no, price"""

_BARS = f"""
    SELECT symbol, {sql.HOUR} AS hour, max(last_price) AS high_price, min(last_price) AS low_price,
           last(last_price ORDER BY close_time, last_price) AS close_price"""

RESTATED_BARS = f"""
WITH {sql.READINGS}, {sql.DUMPS},
everything AS (
    SELECT symbol, close_time, last_price FROM readings
    UNION ALL SELECT symbol, close_time, {sql.finite_double("last_price")} FROM dump_records),
earlier AS ({_BARS} FROM readings GROUP BY ALL),
later AS ({_BARS} FROM everything WHERE symbol IS NOT NULL AND close_time IS NOT NULL AND last_price > 0 GROUP BY ALL)
SELECT symbol, {sql.HOUR_START}, IF(e.close_price IS NULL, 'insert', 'update') AS change_kind,
       l.high_price, l.low_price, l.close_price, e.close_price AS old_close
FROM later l LEFT JOIN earlier e USING (symbol, hour)
WHERE (l.high_price, l.low_price, l.close_price) IS DISTINCT FROM (e.high_price, e.low_price, e.close_price)"""

# All star schema columns except the surrogate key `pair_key`, whose values depend on the loader.
DAILY_PAIR_FACTS = f"""
WITH {sql.FINITE}
SELECT left(batch_id, 8) AS batch_day, symbol, base_asset, quote_asset, base_asset IS NULL AS is_placeholder,
       count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       min(last_price) FILTER (last_price > 0) AS min_price, max(last_price) FILTER (last_price > 0) AS max_price,
       avg(last_price) FILTER (last_price > 0) AS avg_price, max(quote_volume) AS max_quote_volume
FROM finite LEFT JOIN pairs USING (symbol) WHERE symbol IS NOT NULL GROUP BY ALL"""

QUARANTINED_TICKERS = f"""
WITH parsed AS (
    SELECT *, {sql.finite_double("last_price")} AS p, {sql.finite_double("quote_volume")} AS v, {sql.finite_double("bid_price")} AS bid,
           {sql.finite_double("ask_price")} AS ask, {sql.finite_double("low_price")} AS lo, {sql.finite_double("high_price")} AS hi
    FROM tickers)
SELECT batch_id, symbol, close_time, last_price,
       concat_ws(',',
           CASE WHEN coalesce(trim(symbol, ' '), '') = '' THEN 'no_symbol' END,
           CASE WHEN (p >= 0) IS NOT TRUE THEN 'bad_price' END,
           CASE WHEN (v >= 0) IS NOT TRUE THEN 'bad_volume' END,
           CASE WHEN bid > ask AND ask > 0 THEN 'crossed_book' END,
           CASE WHEN lo > hi THEN 'inverted_range' END,
           CASE WHEN lo <= hi AND (p < lo OR p > hi) THEN 'outside_range' END,
           CASE WHEN open_time > close_time THEN 'reversed_window' END,
           CASE WHEN first_id >= 0 AND trade_count != last_id::hugeint - first_id + 1
                THEN 'count_mismatch' END) AS broken_rules
FROM parsed WHERE broken_rules != ''"""
