WITH intervals AS (
    SELECT b.*,
           coalesce((SELECT min(n.date_dt) FROM balance_fact n
                     WHERE n.group_id = b.group_id AND n.person = b.person AND n.date_dt > b.date_dt),
                    TIMESTAMP '2999-01-01 00:00:00') AS date_to
    FROM balance_fact b
    WHERE b.person IS NOT NULL AND b.date_dt IS NOT NULL
),
rates AS (
    SELECT DISTINCT currency, date, rate FROM fx_daily WHERE day(date) = 1
),
cad AS (
    SELECT i.date_dt AS date, i.date_to, i.group_id, i.person, i.source, i.product, i.amount,
           CASE WHEN i.currency = 'CAD' THEN CAST(i.amount AS DOUBLE)
                WHEN i.currency IS NOT NULL THEN CAST(i.amount AS DOUBLE) / r.rate END AS amount_cad
    FROM intervals i
    LEFT JOIN rates r ON r.currency = i.currency AND r.date = CAST(date_trunc('month', i.date_dt) AS DATE)
)
SELECT * FROM cad
