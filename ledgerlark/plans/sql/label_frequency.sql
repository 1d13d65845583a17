WITH stage AS (
    SELECT * FROM expense_fact
    WHERE deleted_dt IS NULL
      AND coalesce(creation_method, 'python') NOT IN ('debt_consolidation', 'payment')
),
labels AS (
    SELECT c.name || ': ' || s.name AS label, s.id AS subcat_id
    FROM (SELECT name, unnest(subcategories) AS s FROM category_tree) c
)
SELECT e.exp_desc, l.label, count(*) AS rows
FROM stage e JOIN labels l ON e.subcat_id = l.subcat_id
WHERE e.exp_desc IS NOT NULL
GROUP BY e.exp_desc, l.label
