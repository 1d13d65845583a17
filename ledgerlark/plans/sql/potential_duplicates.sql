WITH stage AS (
    SELECT * FROM expense_fact
    WHERE deleted_dt IS NULL
      AND coalesce(creation_method, 'python') NOT IN ('debt_consolidation', 'payment')
),
labels AS (
    SELECT c.name || ': ' || s.name AS label, s.id AS subcat_id
    FROM (SELECT name, unnest(subcategories) AS s FROM category_tree) c
),
ids AS (
    SELECT DISTINCT group_id, date_dt AS date, exp_cost, exp_id FROM stage WHERE exp_cost IS NOT NULL
)
SELECT group_id, date, exp_cost, count(*) AS pd_count, list_sort(list(exp_id)) AS exp_ids
FROM ids
GROUP BY group_id, date, exp_cost
HAVING count(*) > 1
