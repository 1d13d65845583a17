WITH bounds AS (
    SELECT group_id, CAST(min(date_dt) AS DATE) AS lo, CAST(max(date_dt) AS DATE) AS hi
    FROM expense_fact GROUP BY group_id
),
days AS (
    SELECT b.group_id, CAST(d AS DATE) AS date, b.lo, b.hi
    FROM bounds b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
)
SELECT group_id, date,
       CAST(strftime(date, '%Y%m') AS INTEGER) AS year_month_id,
       strftime(date, '%Y-%m-%d') AS date_id,
       CAST(date - INTERVAL 1 YEAR AS DATE) AS date_ly,
       CAST(year(date) AS INTEGER) AS year_num, CAST(quarter(date) AS INTEGER) AS quarter_num,
       CAST(month(date) AS INTEGER) AS month_num, CAST(strftime(date, '%U') AS INTEGER) AS week_num,
       CAST(day(date) AS INTEGER) AS day_num,
       CAST(date_trunc('year', date) AS DATE) AS year_date, CAST(date_trunc('quarter', date) AS DATE) AS quarter_date,
       CAST(date_trunc('month', date) AS DATE) AS month_date,
       CAST(date_trunc('month', date - INTERVAL 1 YEAR) AS DATE) AS month_date_ly,
       CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_date,
       strftime(date, '%Y %b') AS year_month, strftime(date, '%B') AS month_name, strftime(date, '%A') AS day_name,
       CASE WHEN dayofweek(date) IN (0, 6) THEN 0 ELSE 1 END AS day_is_weekday,
       CASE WHEN date_trunc('month', date) = date_trunc('month', hi) THEN 'This Month'
            WHEN date_trunc('month', date + INTERVAL 1 MONTH) = date_trunc('month', hi) THEN 'Last Month'
            ELSE strftime(date, '%Y %b') END AS year_month_report,
       CAST(datediff('month', date_trunc('month', lo), date_trunc('month', date)) + 1 AS INTEGER) AS month_index
FROM days
