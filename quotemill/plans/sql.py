"""DuckDB reference queries that define each report's expected output from the stored tables."""

from quotemill.operators import sql
from quotemill.schema import COMMON_CURRENCY, DECIMAL_COLUMNS, DUMP_SOURCE, LEAD_PAIR

# Overview

NEWEST_BATCH = f"WITH {sql.METRICS} FROM metrics WHERE batch_id = (SELECT max(batch_id) FROM tickers)"

NEWEST_BATCH_ROWS = f"""
SELECT batch_id, symbol, close_time, trade_count, last_price, quote_volume, timestamp_ingestion
FROM ({NEWEST_BATCH})"""

NEWEST_BATCH_KPIS = (
    f"SELECT batch_id, {sql.KPIS} FROM ({NEWEST_BATCH}) GROUP BY batch_id"
)

HISTORY_METRICS = f"""
WITH {sql.METRICS} SELECT batch_id, symbol, last_price, quote_volume, timestamp_ingestion FROM metrics"""

PRICED_ROWS = f"SELECT batch_id, symbol, last_price FROM ({HISTORY_METRICS}) WHERE last_price != 0"

TRADABLE_ROWS = f"""
SELECT batch_id, symbol, last_price, quote_volume FROM ({HISTORY_METRICS})
WHERE last_price != 0 AND quote_volume IS NOT NULL"""

TRADABLE_EXTRACT = f"SELECT *, isfinite(last_price) AND isfinite(quote_volume) AS is_finite FROM ({TRADABLE_ROWS})"

HISTORY_KPIS = f"SELECT {sql.KPIS} FROM ({HISTORY_METRICS})"
ROW_COUNT = f"SELECT n_rows FROM ({HISTORY_KPIS})"
DISTINCT_SYMBOLS = f"SELECT count_cryptos FROM ({HISTORY_KPIS})"
LOWEST_PRICE = f"SELECT last_price_min FROM ({HISTORY_KPIS})"
HIGHEST_PRICE = f"SELECT last_price_max FROM ({HISTORY_KPIS})"
MEAN_PRICE = f"SELECT last_price_avg FROM ({HISTORY_KPIS})"
LATEST_INGESTION = f"SELECT latest_ingestion FROM ({HISTORY_KPIS})"

KPIS_BY_BATCH = (
    f"SELECT batch_id, {sql.KPIS} FROM ({HISTORY_METRICS}) GROUP BY batch_id"
)

_VOLUME_RANKING_COLUMNS = "symbol, last_price, quote_volume"
VOLUME_LISTS_BY_BATCH = sql.volume_rankings(
    f"({HISTORY_METRICS})", "batch_id,", _VOLUME_RANKING_COLUMNS
)
SMALLEST_VOLUMES = f"FROM ({sql.volume_rankings(f'({HISTORY_METRICS})', '', _VOLUME_RANKING_COLUMNS)}) WHERE side = 'asc'"
LARGEST_VOLUMES = f"FROM ({sql.volume_rankings(f'({HISTORY_METRICS})', '', _VOLUME_RANKING_COLUMNS)}) WHERE side = 'desc'"

PEAK_VOLUME_LISTS = f"""
WITH {sql.FINITE}, peaks AS (
    FROM finite WHERE symbol IS NOT NULL AND quote_volume IS NOT NULL AND last_price != 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY quote_volume DESC, batch_id, last_price) = 1)
{sql.volume_rankings("peaks", "", "symbol, batch_id, last_price, quote_volume")}"""

KPI_CUBE = f"""
WITH {sql.FINITE}, labelled AS (SELECT *, left(batch_id, 8) AS batch_day FROM finite LEFT JOIN pairs USING (symbol))
SELECT ['day_quote', 'day', 'quote', 'all'][grouping(batch_day, quote_asset) + 1] AS grain,
       batch_day, quote_asset, {sql.KPIS}
FROM labelled GROUP BY CUBE (batch_day, quote_asset) HAVING count(*) > 0"""

# Ingestion

HOURLY_SCHEDULE = f"""
WITH runs AS (
    SELECT run_id, date_trunc('hour', {sql.utc_timestamp("started_at")}) AS hour_start,
           {sql.batch_id_at("started_at")} AS batch_id FROM job_runs),
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM runs),
held AS (
    SELECT hour_start, count(DISTINCT batch_id) AS batches, count(*) AS total
    FROM (SELECT DISTINCT hour_start, batch_id FROM runs) JOIN tickers USING (batch_id) GROUP BY ALL)
SELECT hour_start, (SELECT count(*) FROM runs WHERE runs.hour_start = hours.hour_start) AS n_runs,
       coalesce(batches, 0) AS n_batches, coalesce(total, 0) AS n_rows,
       CASE WHEN hour_start NOT IN (SELECT hour_start FROM runs) THEN 'no_run'
            WHEN batches IS NULL THEN 'missing_batch' ELSE 'ok' END AS status
FROM hours LEFT JOIN held USING (hour_start)"""

RETRIES_BY_RUN = f"""
WITH {sql.ATTEMPTS}, tried AS (
    SELECT *, min(attempt) FILTER (good) OVER request AS first_good, count(*) OVER request AS tries,
           epoch_us(sent_at) - min(epoch_us(sent_at)) OVER request AS elapsed
    FROM attempts WINDOW request AS (PARTITION BY run_id, request_id))
SELECT run_id, count(DISTINCT request_id) AS n_requests, count(*) AS n_attempts, count(*) FILTER (good) AS n_good,
       count(*) FILTER (http_status = 200 AND NOT good) AS n_bad_body,
       count(*) FILTER (http_status = 429) AS n_rate_limited,
       count(*) FILTER (http_status IS NULL) AS n_no_response,
       count(*) FILTER (http_status NOT IN (200, 429)) AS n_other_status,
       count(DISTINCT request_id) FILTER (first_good > 1) AS n_recovered,
       count(DISTINCT request_id) FILTER (tries >= 5 AND first_good IS NULL) AS n_exhausted,
       max(elapsed) AS max_span_us
FROM tried GROUP BY run_id"""

DUMP_SCHEMA = f"""
WITH {sql.DUMPS}, members AS (
    SELECT dump_id, member.key AS field_name,
           CASE member.type WHEN 'NULL' THEN NULL WHEN 'BIGINT' THEN 'long' WHEN 'UBIGINT' THEN 'long'
                WHEN 'OBJECT' THEN 'struct' WHEN 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS kind
    FROM dump_items, json_each(item) AS member)
SELECT field_name, row_number() OVER (ORDER BY field_name)::int AS field_position,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('long', 'double')) THEN 'double' ELSE 'string' END AS inferred_type,
       count(*) AS n_present, count(*) - count(kind) AS n_null, count(DISTINCT dump_id) AS n_dumps
FROM members GROUP BY field_name"""

STAMPED_DUMP_RECORDS = f"""
WITH {sql.DUMPS}
SELECT {sql.batch_id_at("picked_at")} || '_test' AS batch_id, * EXCLUDE (dump_id, picked_at),
       {sql.utc_timestamp("picked_at")} AS timestamp_ingestion,
       strftime(timestamp_ingestion, '%Y-%m-%d') AS batch_date, '{DUMP_SOURCE}' AS source
FROM dump_records"""

LANDED_ROWS = f"WITH {sql.LANDED} SELECT * EXCLUDE (batch_date, source) FROM landed"

FOLDER_AUDIT = f"""
WITH {sql.LINES}, kinds AS (
    SELECT *, CASE WHEN folder = '' THEN 'loose' WHEN NOT {sql.IS_BATCH_FOLDER} THEN 'stray'
                   WHEN ends_with(folder, '_test') THEN 'dump' ELSE 'snapshot' END AS folder_kind,
           len(cells) - IF(folder_kind = 'dump', 24, 23) AS surplus
    FROM lines)
SELECT folder, folder_kind, count(DISTINCT file_name) AS n_files,
       count(*) FILTER ({sql.IS_DATA_LINE}) AS n_data_lines,
       count(*) FILTER (line_no > 1 AND line_text = '') AS n_empty_lines,
       count(*) FILTER ({sql.IS_DATA_LINE} AND surplus < 0) AS n_short,
       count(*) FILTER ({sql.IS_DATA_LINE} AND surplus > 0) AS n_long,
       folder IS NOT DISTINCT FROM (SELECT max(folder) FROM lines WHERE {sql.IS_BATCH_FOLDER}) AS is_newest
FROM kinds GROUP BY folder, folder_kind"""

LANDING_RECONCILIATION = f"""
WITH {sql.FETCHED},
in_log AS (
    SELECT {sql.batch_id_at("started_at")} AS batch_id, count(fetched.run_id) AS n_fetched
    FROM job_runs LEFT JOIN fetched USING (run_id)
    WHERE job_runs.run_id IN (SELECT run_id FROM api_responses) GROUP BY ALL),
in_folders AS (
    SELECT folder AS batch_id, count(*) FILTER ({sql.IS_DATA_LINE}) AS n_landed
    FROM landed_lines WHERE {sql.IS_BATCH_FOLDER} GROUP BY ALL),
in_history AS (SELECT batch_id, count(*) AS n_history FROM tickers GROUP BY ALL)
SELECT batch_id, n_fetched, n_landed, n_history,
       CASE WHEN list_count([n_fetched, n_landed, n_history]) = 1 THEN 'single_source'
            WHEN list_unique([n_fetched, n_landed, n_history]) = 1 THEN 'agree' ELSE 'differ' END AS status
FROM in_log FULL JOIN in_folders USING (batch_id) FULL JOIN in_history USING (batch_id)"""

# Data quality

DECIMAL_PROFILE = f"""
WITH cells AS (
    SELECT batch_id, field_name, text, {sql.number("text")} AS parsed, {sql.finite_double("text")} AS value
    FROM tickers UNPIVOT INCLUDE NULLS (text FOR field_name IN ({", ".join(DECIMAL_COLUMNS)})))
SELECT batch_id, field_name, count(*) FILTER (text IS NULL) AS n_null,
       count(*) FILTER (trim(text, ' ') = '') AS n_blank,
       count(*) FILTER (trim(text, ' ') != '' AND parsed IS NULL) AS n_unparsable,
       count(parsed) - count(value) AS n_nonfinite, count(*) FILTER (value < 0) AS n_negative,
       count(*) FILTER (value = 0) AS n_zero, count(*) FILTER (value > 0) AS n_positive,
       min(value) AS min_value, max(value) AS max_value
FROM cells GROUP BY ALL"""

DEDUPLICATED_READINGS = f"""
SELECT symbol, close_time, batch_id, {sql.utc_timestamp("timestamp_ingestion")} AS timestamp_ingestion, last_price, quote_volume,
       count(*) OVER reading AS n_copies, count(DISTINCT batch_id) OVER reading AS n_batches,
       count(DISTINCT (last_price, quote_volume)) OVER reading > 1 AS conflicting
FROM tickers WHERE symbol IS NOT NULL AND close_time IS NOT NULL
WINDOW reading AS (PARTITION BY symbol, close_time)
QUALIFY row_number() OVER (reading ORDER BY batch_id, tickers.timestamp_ingestion NULLS LAST,
                           last_price NULLS LAST, quote_volume NULLS LAST) = 1"""

SNAPSHOT_COMPLETENESS = f"""
WITH {sql.FINITE}, counted AS (
    SELECT batch_id, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
           count(DISTINCT timestamp_ingestion) AS n_writes, count(*) FILTER (last_price > 0) AS n_priced
    FROM finite WHERE {sql.IS_SNAPSHOT} GROUP BY ALL)
SELECT *, median(n_symbols) OVER (ORDER BY batch_id ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS expected_symbols,
       CASE WHEN n_writes > 1 THEN 'doubled' WHEN 5 * n_symbols < 4 * expected_symbols THEN 'short'
            WHEN n_priced = 0 THEN 'unpriced' ELSE 'ok' END AS status
FROM counted"""

INGESTION_LAG = f"""
WITH lags AS (SELECT batch_id, {sql.epoch_period("epoch_us(timestamp_ingestion)", 1000)} - close_time AS age FROM tickers),
ranked AS (
    SELECT *, count(age) OVER (PARTITION BY batch_id ORDER BY age) AS up_to,
           count(age) OVER (PARTITION BY batch_id) AS total FROM lags)
SELECT batch_id, count(age) AS n_timed, count(*) FILTER (age < 0) AS n_future,
       count(*) FILTER (age > 3600000) AS n_stale, min(age) FILTER (2 * up_to >= total) AS p50_lag_ms,
       min(age) FILTER (100 * up_to >= 99 * total) AS p99_lag_ms, max(age) AS max_lag_ms
FROM ranked GROUP BY batch_id"""

BAD_TICKS = f"""
WITH {sql.POINTS}
SELECT symbol, close_time, price AS last_price, median(price) OVER around AS local_median,
       (count(*) OVER around)::int AS n_neighbours
FROM points
WINDOW around AS (PARTITION BY symbol ORDER BY close_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY n_neighbours >= 4 AND (price > 2 * local_median OR price < local_median / 2)"""

UNLISTED_SYMBOLS = """
SELECT symbol, count(*) AS n_rows, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       (SELECT min(p.symbol) FROM pairs p
        WHERE upper(trim(p.symbol, ' ')) = upper(trim(t.symbol, ' '))) AS suggested_symbol
FROM tickers t WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM pairs) GROUP BY symbol"""

VOLUME_DRIFT = f"""
WITH {sql.FINITE}, {sql.CALENDAR},
sizes AS (SELECT n, batch_id, count(quote_volume) AS total FROM finite JOIN calendar USING (batch_id) GROUP BY ALL),
pooled AS (
    SELECT n + age AS n, age, quote_volume FROM finite JOIN calendar USING (batch_id), (VALUES (0), (1)) AS ages(age)
    WHERE quote_volume IS NOT NULL),
gaps AS (
    SELECT n, abs(sum(age) OVER up_to / sum(age) OVER whole - sum(1 - age) OVER up_to / sum(1 - age) OVER whole) AS gap
    FROM pooled WINDOW whole AS (PARTITION BY n), up_to AS (PARTITION BY n ORDER BY quote_volume))
SELECT a.batch_id, b.batch_id AS prev_batch_id, a.total AS n_values, b.total AS n_prev_values,
       CASE WHEN a.total > 0 AND b.total > 0 THEN (SELECT max(gap) FROM gaps WHERE n = a.n) END AS ks_distance
FROM sizes a JOIN sizes b ON a.n = b.n + 1"""

# Listings

LISTING_SPANS = f"""
WITH {sql.CALENDAR},
present AS (SELECT DISTINCT symbol, batch_id, n FROM tickers JOIN calendar USING (batch_id) WHERE symbol IS NOT NULL),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS run FROM present)
SELECT symbol, (row_number() OVER spans)::int AS span_no, min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id, count(*) AS n_snapshots, min(n) - lag(max(n)) OVER spans - 1 AS missed_before,
       max(n) = (SELECT max(n) FROM calendar) AS is_current
FROM runs GROUP BY symbol, run WINDOW spans AS (PARTITION BY symbol ORDER BY run)"""

SNAPSHOT_CHANGES = f"""
WITH {sql.FINITE}, {sql.CALENDAR}, states AS (
    SELECT n, symbol, last_price, quote_volume FROM finite JOIN calendar USING (batch_id) WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY n, symbol ORDER BY close_time DESC NULLS LAST,
                               last_price DESC NULLS LAST, quote_volume DESC NULLS LAST) = 1)
SELECT batch_id, coalesce(a.symbol, b.symbol) AS symbol,
       CASE WHEN b.n IS NULL THEN 'insert' WHEN a.n IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       b.last_price AS old_price, b.quote_volume AS old_volume, a.last_price AS new_price, a.quote_volume AS new_volume
FROM states a FULL JOIN states b ON a.symbol = b.symbol AND a.n = b.n + 1
JOIN calendar ON calendar.n = coalesce(a.n, b.n + 1)
WHERE change_kind != 'update' OR old_price IS DISTINCT FROM new_price OR old_volume IS DISTINCT FROM new_volume"""

TRADING_HALTS = """
WITH readings AS (
    SELECT symbol, close_time, max(last_id) AS id FROM tickers
    WHERE symbol IS NOT NULL AND close_time IS NOT NULL AND last_id IS NOT NULL GROUP BY ALL),
flagged AS (
    SELECT *, id != -1 AND id IS DISTINCT FROM lag(id) OVER (PARTITION BY symbol ORDER BY close_time) AS starts,
           close_time = max(close_time) OVER (PARTITION BY symbol) AS is_last FROM readings),
runs AS (SELECT *, sum(starts::int) OVER (PARTITION BY symbol ORDER BY close_time) AS run FROM flagged)
SELECT symbol, min(close_time) AS start_time, max(close_time) AS end_time, count(*) AS n_readings,
       bool_or(is_last) AS is_ongoing
FROM runs GROUP BY symbol, run HAVING end_time - start_time >= 10800000"""

# Rankings

TOP_MOVERS = f"""
WITH {sql.FINITE}, changes AS (
    SELECT batch_id, quote_asset, symbol,
           last(price_change_percent ORDER BY close_time NULLS FIRST, price_change_percent) AS change_percent
    FROM finite JOIN pairs USING (symbol) WHERE price_change_percent IS NOT NULL GROUP BY ALL)
SELECT batch_id, quote_asset, IF(change_percent > 0, 'gain', 'loss') AS side,
       row_number() OVER (PARTITION BY batch_id, quote_asset, side
                          ORDER BY abs(change_percent) DESC, symbol)::int AS list_rank,
       symbol, change_percent
FROM changes WHERE change_percent != 0 QUALIFY list_rank <= 20"""

VOLUME_CONCENTRATION = f"""
WITH {sql.FINITE}, volumes AS (
    SELECT batch_id, quote_asset, symbol, max(quote_volume) AS v
    FROM finite JOIN pairs USING (symbol) WHERE quote_volume > 0 GROUP BY ALL),
shares AS (
    SELECT *, v / sum(v) OVER market AS share, row_number() OVER (market ORDER BY v DESC, symbol) AS place
    FROM volumes WINDOW market AS (PARTITION BY batch_id, quote_asset))
SELECT batch_id, quote_asset, count(*) AS n_pairs, sum(v) AS total_volume,
       sum(share) FILTER (place <= 20) AS top_20_share, sum(share * share) AS hhi, arg_min(symbol, place) AS leader
FROM shares GROUP BY ALL"""

_RANKS = f"""{sql.FINITE}, {sql.CALENDAR}, volumes AS (
    SELECT n, batch_id, symbol, max(quote_volume) AS quote_volume FROM finite JOIN calendar USING (batch_id)
    WHERE symbol IS NOT NULL AND last_price != 0 AND quote_volume IS NOT NULL GROUP BY ALL),
ranks AS (SELECT *, row_number() OVER (PARTITION BY n ORDER BY quote_volume DESC, symbol) AS place FROM volumes)"""

RANK_CHANGES = f"""
WITH {_RANKS}
SELECT a.batch_id, a.symbol, a.quote_volume, a.place AS volume_rank, b.place AS prev_rank,
       b.place - a.place AS places_gained, a.place <= 20 AND coalesce(b.place > 20, true) AS entered_top_20
FROM ranks a LEFT JOIN ranks b ON a.symbol = b.symbol AND a.n = b.n + 1"""

LIST_TENURE = f"""
WITH {_RANKS},
listed AS (SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS stay FROM ranks WHERE place <= 20),
stays AS (SELECT *, count(*) OVER (PARTITION BY symbol, stay) AS length FROM listed)
SELECT symbol, count(*) AS n_lists, min(place)::int AS best_rank, min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id, count(DISTINCT stay) AS n_stays, max(length) AS longest_stay
FROM stays GROUP BY symbol"""

# Market

PRICE_QUARTILES = f"""
WITH {sql.FINITE}, quartiles AS (
    SELECT batch_id, count(*) AS n_prices, quantile_cont(last_price, 0.25) AS p25,
           quantile_cont(last_price, 0.5) AS p50, quantile_cont(last_price, 0.75) AS p75,
           quantile_cont(last_price, 0.99) AS p99
    FROM finite WHERE last_price > 0 GROUP BY batch_id)
SELECT *, p50 / lag(p50) OVER (PARTITION BY {sql.IS_SNAPSHOT} ORDER BY batch_id) AS median_ratio FROM quartiles"""

MARKET_BREADTH = f"""
WITH {sql.SNAPSHOT_PRICES}, moves AS (
    SELECT a.n, a.price, b.price AS previous, max(a.price) OVER earlier AS high, min(a.price) OVER earlier AS low
    FROM prices a LEFT JOIN prices b ON a.symbol = b.symbol AND a.n = b.n + 1
    WINDOW earlier AS (PARTITION BY a.symbol ORDER BY a.n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
counted AS (
    SELECT batch_id, count(*) FILTER (price > previous) AS n_up, count(*) FILTER (price < previous) AS n_down,
           count(*) FILTER (price = previous) AS n_flat, count(*) FILTER (price > high) AS n_new_highs,
           count(*) FILTER (price < low) AS n_new_lows
    FROM calendar LEFT JOIN moves USING (n) GROUP BY batch_id)
SELECT *, sum(n_up - n_down) OVER (ORDER BY batch_id)::bigint AS advance_decline FROM counted"""

MARKET_INDEX = f"""
WITH {sql.RETURNS}
SELECT quote_asset, {sql.HOUR_START}, count(*) AS n_pairs,
       100 * exp(sum(median(r)) OVER (PARTITION BY quote_asset ORDER BY hour)) AS index_level
FROM returns JOIN pairs USING (symbol) GROUP BY quote_asset, hour"""

TRADE_ACTIVITY = f"""
WITH {sql.TRADES}, cells AS (
    SELECT quote_asset, ((hour % 24 + 24) % 24)::int AS hour_of_day, count(*) AS n_pair_hours,
           sum(trades)::bigint AS n_trades
    FROM trades JOIN pairs USING (symbol) GROUP BY ALL)
SELECT *, n_trades / nullif(sum(n_trades) OVER (PARTITION BY quote_asset), 0) AS trade_share FROM cells"""

DAILY_LIQUIDITY = f"""
WITH quotes AS (
    SELECT symbol, close_time, {sql.finite_double("bid_price")} AS bid, {sql.finite_double("ask_price")} AS ask,
           {sql.finite_double("bid_qty")} AS bid_size, {sql.finite_double("ask_qty")} AS ask_size,
           20000 * (ask - bid) / (ask + bid) AS spread
    FROM (SELECT DISTINCT symbol, close_time, bid_price, ask_price, bid_qty, ask_qty FROM tickers)
    WHERE symbol IS NOT NULL AND close_time IS NOT NULL AND 0 < bid AND bid <= ask)
SELECT symbol, {sql.TRADE_DATE}, count(*) AS n_quotes, avg(spread) AS avg_spread_bps,
       median(spread) AS median_spread_bps, max(spread) AS max_spread_bps,
       avg(bid * bid_size + ask * ask_size) FILTER (bid_size >= 0 AND ask_size >= 0) AS avg_depth
FROM quotes GROUP BY ALL"""

COMMON_TURNOVER = f"""
WITH {sql.READINGS}, volumes AS (
    SELECT symbol, close_time, quote_asset, max(quote_volume) AS quote_volume FROM finite JOIN pairs USING (symbol)
    WHERE close_time IS NOT NULL AND quote_volume >= 0 GROUP BY ALL),
rates AS (
    SELECT base_asset, close_time AS taken, max(last_price) AS price FROM readings JOIN pairs USING (symbol)
    WHERE quote_asset = '{COMMON_CURRENCY}' GROUP BY ALL)
SELECT volumes.*,
       CASE WHEN quote_asset = '{COMMON_CURRENCY}' THEN 1 WHEN close_time - taken <= 7200000 THEN price END AS rate,
       CASE WHEN quote_asset = '{COMMON_CURRENCY}' THEN close_time WHEN rate IS NOT NULL THEN taken END AS rate_time,
       quote_volume * rate AS common_volume
FROM volumes ASOF LEFT JOIN rates ON quote_asset = base_asset AND close_time >= taken"""

# Time series

PRICE_CANDLES = f"""
WITH {sql.POINTS}
SELECT symbol, interval_hours, time_bucket(to_hours(interval_hours), epoch_ms(close_time)) AS interval_start,
       arg_min(price, close_time) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, close_time) AS close_price, count(*) AS n_points
FROM points, (VALUES (1), (4), (24)) AS lengths(interval_hours) GROUP BY ALL"""

HOURLY_GRID = f"""
WITH {sql.CLOSES}, reached AS (
    SELECT symbol, hour + age AS hour, close_price, age, max(hour) OVER (PARTITION BY symbol) AS last_hour
    FROM closes, range(25) AS ages(age))
SELECT symbol, {sql.HOUR_START}, arg_min(close_price, age) AS close_price, min(age)::int AS age_hours
FROM reached WHERE hour <= last_hour GROUP BY ALL"""

PRICE_BANDS = f"""
WITH {sql.POINTS}
SELECT symbol, close_time, price AS last_price, count(*) OVER past AS n_points, avg(price) OVER past AS avg_price,
       stddev_samp(price) OVER past AS stddev_price,
       min(price) OVER past AS min_price, max(price) OVER past AS max_price
FROM points
WINDOW past AS (PARTITION BY symbol ORDER BY close_time RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW)"""

OPENING_PRICE_AUDIT = f"""
WITH {sql.POINTS}, opens AS (
    SELECT symbol, close_time, max(last_price) AS last_price, max(open_price) FILTER (open_price > 0) AS reported_open
    FROM readings GROUP BY ALL),
matched AS (
    SELECT o.*, max(p.close_time) AS past_time, arg_max(p.price, p.close_time) AS past_price
    FROM opens o LEFT JOIN points p
      ON o.symbol = p.symbol AND p.close_time BETWEEN o.close_time - 93600000 AND o.close_time - 86400000
    GROUP BY ALL)
SELECT *, last_price / past_price AS day_ratio, reported_open / past_price AS open_ratio FROM matched"""

DAILY_TWAP = f"""
WITH {sql.POINTS}, stretches AS (
    SELECT symbol, price, close_time AS since, lead(close_time) OVER (PARTITION BY symbol ORDER BY close_time) AS next,
           least(next, since + 7200000) AS until FROM points QUALIFY next IS NOT NULL),
days AS (
    SELECT *, unnest(range({sql.epoch_period("since", 86_400_000)} * 86400000, until, 86400000)) AS close_time
    FROM stretches),
held AS (SELECT *, least(until, close_time + 86400000) - greatest(since, close_time) AS ms FROM days)
SELECT symbol, {sql.TRADE_DATE}, sum(ms)::bigint AS covered_ms, sum(price * ms) / sum(ms) AS twap
FROM held GROUP BY ALL"""

# Risk

DAILY_VOLATILITY = f"""
WITH {sql.POINTS}, changes AS (
    SELECT *, ln(price / lag(price) OVER series) AS r, close_time - lag(close_time) OVER series AS gap
    FROM points WINDOW series AS (PARTITION BY symbol ORDER BY close_time))
SELECT symbol, {sql.TRADE_DATE}, count(*) AS n_returns, sqrt(sum(r * r)) AS realized_vol,
       max(abs(r)) AS max_abs_return, max(gap) AS max_gap_ms
FROM changes WHERE r IS NOT NULL GROUP BY ALL"""

MAX_DRAWDOWNS = f"""
WITH {sql.POINTS},
peaks AS (SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY close_time) AS peak FROM points),
troughs AS (FROM peaks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price / peak, close_time) = 1)
SELECT t.symbol, 1 - t.price / peak AS drawdown, min(p.close_time) FILTER (p.price = peak) AS peak_time,
       CASE WHEN t.price < peak THEN t.close_time END AS trough_time,
       min(p.close_time) FILTER (p.price >= peak AND p.close_time > t.close_time) AS recovery_time
FROM troughs t LEFT JOIN points p ON p.symbol = t.symbol AND t.price < peak GROUP BY ALL"""

RISK_METRICS = f"""
WITH {sql.RETURNS}, gathered AS (
    SELECT a.symbol, count(*) AS n_returns, list(a.r ORDER BY a.r)[:ceil(count(*) / 20)::int] AS tail,
           count(b.r) AS n_common, count(DISTINCT b.r) AS n_different, regr_slope(a.r, b.r) AS slope
    FROM returns a LEFT JOIN returns b ON a.hour = b.hour AND b.symbol = '{LEAD_PAIR}' GROUP BY ALL)
SELECT symbol, n_returns, -tail[-1] AS var_95, -list_avg(tail) AS shortfall_95, n_common,
       CASE WHEN n_common >= 20 AND n_different > 1 THEN slope END AS beta
FROM gathered WHERE n_returns >= 20"""

SAME_BASE_CORRELATIONS = f"""
WITH {sql.RETURNS}, markets AS (FROM returns JOIN pairs USING (symbol)),
shifted AS (SELECT *, hour + lag_hours AS later FROM markets, (VALUES (-1), (0), (1)) AS lags(lag_hours))
SELECT a.base_asset, a.symbol AS symbol_a, b.symbol AS symbol_b, lag_hours, count(*) AS n_hours,
       CASE WHEN count(DISTINCT a.r) > 1 AND count(DISTINCT b.r) > 1 THEN corr(a.r, b.r) END AS correlation
FROM shifted a JOIN markets b ON a.base_asset = b.base_asset AND a.symbol < b.symbol AND a.later = b.hour
GROUP BY ALL HAVING count(*) >= 24"""

# Network

_ASSETS = "assets AS (SELECT base_asset AS asset FROM pairs UNION SELECT quote_asset FROM pairs)"

MARKET_COMPONENTS = f"""
WITH RECURSIVE {_ASSETS},
active AS (FROM pairs WHERE symbol IN (SELECT symbol FROM tickers WHERE trade_count > 0)),
links AS (SELECT base_asset AS a, quote_asset AS b FROM active UNION SELECT quote_asset, base_asset FROM active),
reach(asset, other) AS (SELECT asset, asset FROM assets UNION SELECT asset, b FROM reach JOIN links ON other = a)
SELECT asset, min(other) AS component, count(*) AS n_assets, bool_or(other = '{COMMON_CURRENCY}') AS reaches_common
FROM reach GROUP BY asset"""

PROFITABLE_TRIANGLES = f"""
WITH {sql.FINITE},
quotes AS (FROM finite JOIN pairs USING (symbol) WHERE {sql.IS_SNAPSHOT} AND 0 < bid_price AND bid_price <= ask_price),
rates AS (
    SELECT batch_id, src, dst, max(rate) AS rate
    FROM (SELECT batch_id, base_asset AS src, quote_asset AS dst, bid_price AS rate FROM quotes
          UNION ALL SELECT batch_id, quote_asset, base_asset, 1 / ask_price FROM quotes)
    WHERE src != dst GROUP BY ALL)
SELECT a.batch_id, a.src AS asset_a, b.src AS asset_b, c.src AS asset_c, a.rate * b.rate * c.rate AS gross_factor
FROM rates a JOIN rates b ON a.batch_id = b.batch_id AND a.dst = b.src
JOIN rates c ON a.batch_id = c.batch_id AND b.dst = c.src AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src AND gross_factor > 1.003"""

# Assets

COMPOSITE_PRICES = f"""
WITH {sql.FINITE}, kept AS (
    FROM finite JOIN pairs USING (symbol) WHERE {sql.IS_SNAPSHOT} AND last_price > 0 AND quote_volume > 0
    QUALIFY row_number() OVER (PARTITION BY batch_id, symbol
        ORDER BY close_time DESC NULLS LAST, last_price DESC, quote_volume DESC) = 1),
best AS (SELECT batch_id, base_asset, quote_asset, max(last_price) AS price FROM kept GROUP BY ALL),
markets AS (
    SELECT k.*, if(k.quote_asset = '{COMMON_CURRENCY}', 1, coalesce(d.price, 1 / i.price)) AS rate
    FROM kept k
    LEFT JOIN best d ON d.batch_id = k.batch_id AND d.base_asset = k.quote_asset AND d.quote_asset = '{COMMON_CURRENCY}'
    LEFT JOIN best i ON i.batch_id = k.batch_id AND i.quote_asset = k.quote_asset AND i.base_asset = '{COMMON_CURRENCY}'
    WHERE rate IS NOT NULL)
SELECT batch_id, base_asset, count(*) AS n_markets, sum(quote_volume * rate) AS turnover,
       weighted_avg(last_price * rate, quote_volume * rate) AS composite_price,
       min(last_price * rate) AS lowest_price, max(last_price * rate) AS highest_price,
       turnover / sum(turnover) OVER (PARTITION BY batch_id) AS turnover_share
FROM markets GROUP BY batch_id, base_asset"""
