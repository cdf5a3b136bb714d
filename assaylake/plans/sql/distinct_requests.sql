-- Each request once.
SELECT DISTINCT ON (request_id) * FROM agent_requests
