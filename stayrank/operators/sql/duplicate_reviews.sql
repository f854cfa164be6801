-- Provider reviews stored more than once.
SELECT domain_id, review_id, count(*) AS copies, min(id) AS first_id,
       count(DISTINCT domain_hotel_id) AS distinct_listings
FROM hotel_review GROUP BY domain_id, review_id HAVING count(*) > 1
