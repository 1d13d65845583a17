SELECT c.id AS cat_id, c.name AS cat_name, c.s.id AS subcat_id, c.s.name AS subcat_name,
       c.name || ': ' || c.s.name AS cat_name_subcat_name
FROM (SELECT id, name, unnest(subcategories) AS s FROM category_tree) c
