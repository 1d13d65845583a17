-- Yearly spending of each member by category and subcategory, with subtotals.
-- :year_from and :year_to are inclusive; null sets no bound.
WITH spent AS (
    SELECT s.group_id, m.person, year(s.date) AS year, s.cat_name_new AS cat_name, s.subcat_name_new AS subcat_name, s.owed_share_cad
    FROM {stage_expense_rows} s
    JOIN (SELECT DISTINCT user_id, person FROM {members}) m ON m.user_id = s.user_id
    WHERE year(s.date) >= coalesce(:year_from, -2147483648) AND year(s.date) <= coalesce(:year_to, 2147483647)
)
SELECT group_id, person, year,
       CASE grouping(cat_name) + grouping(subcat_name) WHEN 2 THEN 'total' WHEN 1 THEN 'category' ELSE 'subcategory' END AS level,
       cat_name, subcat_name, count(*) AS rows, sum(owed_share_cad) AS amount
FROM spent
GROUP BY GROUPING SETS ((group_id, person, year), (group_id, person, year, cat_name), (group_id, person, year, cat_name, subcat_name))
