-- Per provider: crawled listings, stale listings (latest crawl more than 7 days old) and their share.
WITH latest AS (
    SELECT domain_id, domain_hotel_id,
           date_diff('day', CAST(max(crawled_at) AS DATE), DATE '2020-09-08') AS age
    FROM hotel_price_daily GROUP BY domain_id, domain_hotel_id)
SELECT domain_id, count(*) AS listings, count(*) FILTER (WHERE age > 7) AS stale_listings,
       count(*) FILTER (WHERE age > 7) / count(*) AS stale_share
FROM latest GROUP BY domain_id
