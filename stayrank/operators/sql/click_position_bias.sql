-- Funnel per page position.
WITH events AS (
    SELECT DISTINCT id, hotel_id, rank_on_page, lower(trim(action_name)) AS action FROM hotel_logging)
SELECT rank_on_page, count(*) FILTER (WHERE action = 'search') AS searches,
       count(*) FILTER (WHERE action = 'click') AS clicks, count(*) FILTER (WHERE action = 'book') AS books,
       CASE WHEN searches = 0 THEN NULL ELSE clicks / searches END AS ctr,
       CASE WHEN clicks = 0 THEN NULL ELSE books / clicks END AS book_rate
FROM events WHERE action IN ('search', 'click', 'book') GROUP BY rank_on_page
