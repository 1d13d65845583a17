WITH stage AS (
    SELECT * FROM expense_fact
    WHERE deleted_dt IS NULL
      AND coalesce(creation_method, 'python') NOT IN ('debt_consolidation', 'payment')
),
labels AS (
    SELECT c.name || ': ' || s.name AS label, s.id AS subcat_id
    FROM (SELECT name, unnest(subcategories) AS s FROM category_tree) c
)
SELECT e.exp_desc, l.label, e.date_dt AS date, e.exp_id
FROM stage e JOIN labels l ON e.subcat_id = l.subcat_id
WHERE e.date_dt >= TIMESTAMP '2023-01-01 00:00:00' AND e.exp_desc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.exp_desc ORDER BY e.date_dt DESC, e.exp_id DESC, l.label) = 1
