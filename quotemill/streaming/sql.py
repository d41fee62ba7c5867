"""DuckDB reference queries for each streaming job's expected output once all input has arrived."""

from quotemill.operators import sql

KPI_TABLE = (
    f"WITH {sql.METRICS} SELECT batch_id, {sql.KPIS} FROM metrics GROUP BY batch_id"
)

VOLUME_LEADERBOARD = f"""
WITH {sql.FINITE}, newest AS (
    FROM finite WHERE symbol IS NOT NULL AND close_time IS NOT NULL AND quote_volume IS NOT NULL AND last_price != 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY close_time DESC, quote_volume DESC, last_price DESC) = 1)
{sql.volume_rankings("newest", "", "symbol, close_time, last_price, quote_volume")}"""

UNIQUE_READINGS = """
SELECT DISTINCT symbol, close_time, last_id, last_price, quote_volume FROM tickers
WHERE symbol IS NOT NULL AND close_time IS NOT NULL"""

ROUTED_COUNTS = """
WITH newest AS (SELECT batch_id, max(close_time) AS time FROM tickers GROUP BY batch_id),
cutoffs AS (
    SELECT batch_id, (SELECT max(time) - 7200000 FROM newest b WHERE b.batch_id < a.batch_id) AS cutoff_time
    FROM newest a)
SELECT batch_id, cutoff_time, count(*) FILTER (close_time >= coalesce(cutoff_time, close_time)) AS n_on_time,
       count(*) FILTER (close_time < cutoff_time) AS n_late, count(*) FILTER (close_time IS NULL) AS n_untimed
FROM tickers JOIN cutoffs USING (batch_id) GROUP BY ALL"""

QUARTER_HOUR_CANDLES = f"""
WITH {sql.READINGS}
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, epoch_ms(close_time)) AS window_start,
       first(last_price ORDER BY close_time, last_price DESC) AS open_price, max(last_price) AS high_price,
       min(last_price) AS low_price, last(last_price ORDER BY close_time, last_price) AS close_price, count(*) AS n_rows
FROM readings GROUP BY ALL"""

SENTIMENT_WINDOWS = f"""
WITH {sql.FINITE}
SELECT date_trunc('hour', epoch_ms(close_time)) - to_hours(age) AS window_start, quote_asset, count(*) AS n_rows,
       count(*) FILTER (price_change_percent > 0) AS n_rising, count(*) FILTER (price_change_percent < 0) AS n_falling,
       min(price_change_percent) AS min_change, max(price_change_percent) AS max_change
FROM finite LEFT JOIN pairs USING (symbol), range(6) AS ages(age)
WHERE close_time IS NOT NULL AND price_change_percent IS NOT NULL GROUP BY ALL"""

FEED_SESSIONS = """
WITH flagged AS (
    SELECT symbol, close_time,
           close_time - lag(close_time) OVER (PARTITION BY symbol ORDER BY close_time) > 5400000 AS starts
    FROM tickers WHERE symbol IS NOT NULL AND close_time IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY close_time) AS n FROM flagged)
SELECT symbol, min(close_time) AS start_time, max(close_time) AS end_time, count(*) AS n_rows
FROM numbered GROUP BY symbol, n"""

PRICE_ALERTS = f"""
WITH RECURSIVE {sql.READINGS},
points AS (SELECT symbol, close_time, batch_id, max(last_price) AS price FROM readings GROUP BY ALL),
taken AS MATERIALIZED (
    FROM points
    QUALIFY (close_time <= max(close_time) OVER (PARTITION BY symbol ORDER BY batch_id, close_time
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE),
anchors(symbol, close_time, batch_id, anchor_price, last_price) AS (
    SELECT symbol, min(close_time), min(batch_id), NULL::double, arg_min(price, close_time) FROM taken GROUP BY symbol
    UNION ALL
    SELECT t.symbol, min(t.close_time), min(t.batch_id), a.last_price, arg_min(t.price, t.close_time)
    FROM anchors a JOIN taken t ON t.symbol = a.symbol AND t.close_time > a.close_time
    WHERE t.price / a.last_price >= 1.05 OR t.price / a.last_price <= 0.95 GROUP BY t.symbol, a.last_price)
SELECT symbol, close_time, batch_id, IF(last_price > anchor_price, 'up', 'down') AS direction, anchor_price, last_price
FROM anchors WHERE anchor_price IS NOT NULL"""

DUMP_OUTCOMES = f"""
WITH {sql.DUMPS}
SELECT dump_id, IF(payload_status = 'accepted', 'landed', payload_status) AS outcome,
       (SELECT count(*) FROM dump_items WHERE dump_items.dump_id = dumps.dump_id) AS n_records,
       payload_status = 'accepted' AS archived
FROM dumps"""

RETRY_RECOVERIES = f"""
WITH {sql.ATTEMPTS}
SELECT f.request_id, f.attempt, f.run_id, f.http_status, min(s.attempt) AS recovered_attempt,
       arg_min(epoch_us(s.sent_at) - epoch_us(f.sent_at), s.attempt) AS recovery_us
FROM attempts f LEFT JOIN attempts s
  ON s.good AND s.request_id = f.request_id AND s.attempt > f.attempt
 AND epoch_us(s.sent_at) - epoch_us(f.sent_at) BETWEEN 0 AND 120000000
WHERE NOT f.good GROUP BY ALL"""
