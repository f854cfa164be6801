-- Action log, one row per event id (repeats are identical).
SELECT DISTINCT id AS logging_id, user_id, session_id, action_name, hotel_id AS id, rank_on_page,
       reviews_number, star_number, rating_level, overall_score, price
FROM hotel_logging
