-- Sessions per first-action day that searched, clicked, booked.
WITH s AS (
    SELECT session_id, min(created_at) AS first_at,
           bool_or(lower(trim(action_name)) = 'search') AS s,
           bool_or(lower(trim(action_name)) = 'click') AS c,
           bool_or(lower(trim(action_name)) = 'book') AS b
    FROM hotel_logging GROUP BY session_id)
SELECT CAST(first_at AS DATE) AS day, count(*) AS sessions, count(*) FILTER (WHERE s) AS with_search,
       count(*) FILTER (WHERE c) AS with_click, count(*) FILTER (WHERE b) AS with_book
FROM s GROUP BY 1
