-- uses: distinct_ops
SELECT user_id, 'user_memories' AS prefix, namespace, count(*) OVER (PARTITION BY namespace) AS n_users
FROM (SELECT DISTINCT user_id, namespace FROM distinct_ops WHERE user_id != '')
