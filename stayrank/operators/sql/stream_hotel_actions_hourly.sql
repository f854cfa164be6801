-- Final hourly table of the stream: actions per hotel and UTC hour, one per event id.
WITH events AS (SELECT DISTINCT id, hotel_id, created_at, lower(trim(action_name)) AS action FROM hotel_logging)
SELECT hotel_id AS id, date_trunc('hour', created_at) AS hour,
       count(*) FILTER (WHERE action = 'search') AS searches,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       count(*) FILTER (WHERE action = 'book') AS books
FROM events WHERE action IN ('search', 'click', 'book') GROUP BY 1, 2
