WITH dated AS (SELECT * FROM entry_rows WHERE date IS NOT NULL),
counts AS (
    SELECT group_id, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_rows FROM dated GROUP BY 1
    UNION ALL SELECT group_id, 'currency', count(*) FILTER (WHERE currency IS NULL) FROM dated GROUP BY 1
    UNION ALL SELECT group_id, 'description', count(*) FILTER (WHERE description IS NULL) FROM dated GROUP BY 1
    UNION ALL SELECT group_id, 'who_paid', count(*) FILTER (WHERE who_paid IS NULL) FROM dated GROUP BY 1
    UNION ALL SELECT group_id, 'cost', count(*) FILTER (WHERE cost IS NULL) FROM dated GROUP BY 1
    UNION ALL SELECT group_id, 'share', count(*) FILTER (WHERE share IS NULL) FROM dated GROUP BY 1
)
SELECT group_id, column_name, null_rows, sum(null_rows) OVER (PARTITION BY group_id) = 0 AS batch_ok
FROM counts
