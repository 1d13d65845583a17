SELECT b.*,
       coalesce((SELECT min(n.date_dt) FROM balance_fact n
                 WHERE n.group_id = b.group_id AND n.person = b.person AND n.date_dt > b.date_dt),
                TIMESTAMP '2999-01-01 00:00:00') AS date_to
FROM balance_fact b
WHERE b.person IS NOT NULL AND b.date_dt IS NOT NULL
