-- Clicks and bookings by the search that led to them.
WITH asked AS (SELECT DISTINCT id, session_id, endpoint, search_key, created_at FROM search_request),
acted AS (
    SELECT DISTINCT id, session_id, created_at, lower(trim(action_name)) AS action
    FROM hotel_logging WHERE lower(trim(action_name)) IN ('click', 'book')),
led AS (
    SELECT a.id, a.action, first(r.id ORDER BY r.created_at DESC, r.id DESC) AS request
    FROM acted a JOIN asked r ON r.session_id = a.session_id AND r.created_at <= a.created_at
    GROUP BY a.id, a.action),
followed AS (
    SELECT request, count(*) FILTER (WHERE action = 'click') AS clicks, count(*) FILTER (WHERE action = 'book') AS books
    FROM led GROUP BY request)
SELECT endpoint, search_key, count(*) AS requests, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(books), 0)::BIGINT AS books, count(*) FILTER (WHERE books > 0) AS booked_requests
FROM asked LEFT JOIN followed ON request = id GROUP BY endpoint, search_key
