-- Each call to long-term memory once, with its namespace.
SELECT DISTINCT ON (op_id) *, replace(nullif(user_id, ''), '.', '-') AS namespace FROM memory_ops
