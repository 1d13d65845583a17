WITH v AS (
    SELECT DISTINCT ON (id, updated_at) id, updated_at, deleted_at, cost, users FROM expense_docs
),
p AS (
    SELECT id AS exp_id, CAST(replace(updated_at, 'Z', '') AS TIMESTAMP) AS updated_dt,
           deleted_at IS NOT NULL AS is_deleted, TRY_CAST(cost AS DECIMAL(18, 2)) AS exp_cost,
           CAST(len(users) AS INTEGER) AS n_users
    FROM v
)
SELECT exp_id, updated_dt,
       (SELECT min(q.updated_dt) FROM p q WHERE q.exp_id = p.exp_id AND q.updated_dt > p.updated_dt) AS valid_to,
       NOT EXISTS (SELECT 1 FROM p q WHERE q.exp_id = p.exp_id AND q.updated_dt > p.updated_dt) AS is_current,
       is_deleted, exp_cost, n_users,
       CAST((SELECT count(*) FROM p q WHERE q.exp_id = p.exp_id AND q.updated_dt <= p.updated_dt) AS INTEGER) AS version_no
FROM p
