-- Typed reviews, time reduced to its date.
SELECT id AS table_review_id, review_id, domain_id, domain_hotel_id,
       CAST(review_datetime AS DATE) AS review_datetime, score
FROM hotel_review
