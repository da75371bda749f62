WITH closes AS (SELECT ticker, day, ln(close) AS log_close FROM ({bars}) WHERE close > 0 AND NOT isinf(close)),
changes AS (
    SELECT b.ticker, b.day, b.log_close - a.log_close AS change
    FROM closes a JOIN closes b ON b.ticker = a.ticker AND b.day = a.day + 1
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS days, corr(a.change, b.change) AS correlation
FROM changes a JOIN changes b ON b.day = a.day AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker
HAVING count(*) >= {min_days} AND max(a.change) - min(a.change) > 1e-12 AND max(b.change) - min(b.change) > 1e-12
