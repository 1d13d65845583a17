WITH stage AS (
    SELECT * FROM expense_fact
    WHERE deleted_dt IS NULL
      AND coalesce(creation_method, 'python') NOT IN ('debt_consolidation', 'payment')
),
labels AS (
    SELECT c.name || ': ' || s.name AS label, s.id AS subcat_id
    FROM (SELECT name, unnest(subcategories) AS s FROM category_tree) c
),
rates AS (
    SELECT DISTINCT currency, date, rate FROM fx_daily WHERE day(date) = 1
),
rows AS (
    SELECT e.group_id, m.person, CAST(date_trunc('month', e.date_dt) AS DATE) AS month_date,
           CASE WHEN e.exp_currency = 'CAD' THEN CAST(e.paid_share AS DOUBLE)
                WHEN e.exp_currency IS NOT NULL THEN CAST(e.paid_share AS DOUBLE) / r.rate END AS paid_cad,
           CASE WHEN e.exp_currency = 'CAD' THEN CAST(e.owed_share AS DOUBLE)
                WHEN e.exp_currency IS NOT NULL THEN CAST(e.owed_share AS DOUBLE) / r.rate END AS owed_cad
    FROM stage e
    JOIN members m ON m.user_id = e.user_id
    LEFT JOIN rates r ON r.currency = e.exp_currency AND r.date = CAST(date_trunc('month', e.date_dt) AS DATE)
),
monthly AS (
    SELECT group_id, person, month_date, sum(paid_cad) AS paid_cad, sum(owed_cad) AS owed_cad
    FROM rows GROUP BY ALL
)
SELECT group_id, person, month_date, paid_cad, owed_cad, paid_cad - owed_cad AS net_cad,
       sum(paid_cad - owed_cad) OVER (PARTITION BY group_id, person ORDER BY month_date
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_net_cad
FROM monthly
