WITH stage AS (
    SELECT * FROM expense_fact
    WHERE deleted_dt IS NULL
      AND coalesce(creation_method, 'python') NOT IN ('debt_consolidation', 'payment')
),
rates AS (
    SELECT DISTINCT currency, date, rate FROM fx_daily WHERE day(date) = 1
),
amounts AS (
    SELECT e.group_id, m.person, CAST(date_trunc('month', e.date_dt) AS DATE) AS month_date,
           sum(CASE WHEN e.exp_currency = 'CAD' THEN CAST(e.owed_share AS DOUBLE)
                    WHEN e.exp_currency IS NOT NULL THEN CAST(e.owed_share AS DOUBLE) / r.rate END) AS a
    FROM stage e
    JOIN members m ON m.user_id = e.user_id
    LEFT JOIN rates r ON r.currency = e.exp_currency AND r.date = CAST(date_trunc('month', e.date_dt) AS DATE)
    GROUP BY ALL
),
bounds AS (
    SELECT group_id, date_trunc('month', min(date_dt)) AS lo, date_trunc('month', max(date_dt)) AS hi
    FROM expense_fact GROUP BY group_id
),
scaffold AS (
    SELECT b.group_id, p.person, CAST(m AS DATE) AS month_date, datediff('month', b.lo, m) + 1 AS idx,
           year(m) AS y
    FROM bounds b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) t(m), members p
    WHERE p.group_id = b.group_id
),
base AS (
    SELECT s.*, a.a FROM scaffold s LEFT JOIN amounts a USING (group_id, person, month_date)
),
meas AS (
    SELECT b.group_id, b.person, b.month_date, b.a,
           (SELECT sum(c.a) FROM base c WHERE c.group_id = b.group_id AND c.person = b.person
              AND c.y = b.y AND c.idx <= b.idx) AS ytd,
           (SELECT sum(c.a) FROM base c WHERE c.group_id = b.group_id AND c.person = b.person
              AND c.idx BETWEEN b.idx - 2 AND b.idx) / 3 AS m3,
           (SELECT c.a FROM base c WHERE c.group_id = b.group_id AND c.person = b.person
              AND c.idx = b.idx - 1) AS prev
    FROM base b
)
SELECT t.group_id, t.person, t.month_date,
       t.a AS expense_amount_ty, l.a AS expense_amount_ly, t.ytd AS expense_amount_ytd_ty, l.ytd AS expense_amount_ytd_ly,
       t.m3 AS expense_amount_3mnth_ty, l.m3 AS expense_amount_3mnth_ly, t.prev AS expense_amount_prev_mnth_ty, l.prev AS expense_amount_prev_mnth_ly
FROM meas t
LEFT JOIN meas l ON l.group_id = t.group_id AND l.person = t.person
                AND l.month_date = CAST(t.month_date - INTERVAL 12 MONTH AS DATE)
