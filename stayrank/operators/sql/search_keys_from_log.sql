-- Search keys as typed, with their requests and sessions.
SELECT search_key, count(DISTINCT id) AS requests, count(DISTINCT session_id) AS sessions
FROM search_request WHERE search_key IS NOT NULL GROUP BY search_key
