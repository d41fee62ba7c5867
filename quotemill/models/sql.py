"""DuckDB queries over the stored tables for the models that can be expressed in SQL."""

from quotemill.operators import sql

TREND_INDICATORS = f"""
WITH {sql.CLOSES},
changes AS (SELECT *, close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY hour) AS change FROM closes),
so_far AS (
    SELECT *, list(close_price) OVER series AS prices, (list(greatest(change, 0)) OVER series)[2:] AS gains,
           (list(greatest(-change, 0)) OVER series)[2:] AS losses
    FROM changes WINDOW series AS (PARTITION BY symbol ORDER BY hour)),
smoothed AS (
    SELECT *, list_reduce(nullif(gains, []), lambda mean, x: mean + (x - mean) / 14) AS gain,
           list_reduce(nullif(losses, []), lambda mean, x: mean + (x - mean) / 14) AS loss FROM so_far)
SELECT symbol, {sql.HOUR_START}, close_price,
       list_reduce(prices, lambda mean, x: mean + (x - mean) * 2 / 13) AS ema_12,
       list_reduce(prices, lambda mean, x: mean + (x - mean) * 2 / 27) AS ema_26,
       100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM smoothed"""

# The second coefficient is estimated by partialling out the first regressor.
SPREAD_FITS = f"""
WITH {sql.FINITE}, observed AS (
    SELECT quote_asset, ln(trade_count) AS a, ln(high_price / low_price) AS r,
           ln((ask_price - bid_price) / ask_price) AS y
    FROM finite JOIN pairs USING (symbol)
    WHERE trade_count > 0 AND 0 < bid_price AND bid_price < ask_price AND 0 < low_price AND low_price <= high_price),
partialled AS (SELECT *, r - a * regr_slope(r, a) OVER (PARTITION BY quote_asset) AS r_alone FROM observed),
sloped AS (SELECT *, regr_slope(y, r_alone) OVER (PARTITION BY quote_asset) AS c FROM partialled),
fitted AS (
    SELECT *, regr_slope(y - c * r, a) OVER asset AS b,
           least(var_pop(a) OVER asset, var_pop(y) OVER asset) > 1e-20
           AND (max(r_alone) OVER asset) - (min(r_alone) OVER asset) > 1e-9 AS is_unique
    FROM sloped WINDOW asset AS (PARTITION BY quote_asset))
SELECT quote_asset, count(*) AS n_rows, avg(y - b * a - c * r) FILTER (is_unique) AS intercept,
       min(b) FILTER (is_unique) AS activity_coef, min(c) FILTER (is_unique) AS range_coef,
       var_pop(b * a + c * r) FILTER (is_unique) / var_pop(y) AS r_squared
FROM fitted GROUP BY quote_asset HAVING count(*) >= 100"""

MOMENTUM_ACCOUNTS = f"""
WITH {sql.CLOSES}, positions AS (
    SELECT *, close_price / lag(close_price) OVER series AS growth,
           coalesce(lag(close_price) OVER series > lag(close_price, lookback + 1) OVER series, false) AS holds,
           coalesce(lag(close_price, 2) OVER series > lag(close_price, lookback + 2) OVER series, false) AS held
    FROM (SELECT *, unnest(range(1, 25))::int AS lookback FROM closes)
    WINDOW series AS (PARTITION BY symbol, lookback ORDER BY hour)),
accounts AS (
    SELECT *, product(if(held, growth, 1) * if(held != holds, 0.999, 1))
              OVER (PARTITION BY symbol, lookback ORDER BY hour) AS equity
    FROM positions)
SELECT symbol, lookback, count(*) FILTER (held != holds) AS n_trades, arg_max(equity, hour) AS final_equity,
       min(equity) AS lowest_equity, arg_max(close_price, hour) / arg_min(close_price, hour) AS hold_equity
FROM accounts GROUP BY ALL"""
