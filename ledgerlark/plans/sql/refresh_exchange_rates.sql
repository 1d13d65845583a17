WITH months AS (
    SELECT CAST(m AS DATE) AS date
    FROM generate_series(DATE '2020-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(m)
),
cur AS (SELECT DISTINCT currency FROM fx_daily),
day_rates AS (SELECT DISTINCT date, currency, rate FROM fx_daily)
SELECT m.date, c.currency, d.rate
FROM months m JOIN cur c ON true
LEFT JOIN day_rates d ON d.date = m.date AND d.currency = c.currency
