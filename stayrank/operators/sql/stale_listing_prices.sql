-- Listings whose latest crawl is more than 7 days before the ranking date.
SELECT domain_id, domain_hotel_id, max(crawled_at) AS last_crawled_at,
       date_diff('day', CAST(max(crawled_at) AS DATE), DATE '2020-09-08') AS days_since_crawl
FROM hotel_price_daily GROUP BY domain_id, domain_hotel_id
HAVING date_diff('day', CAST(max(crawled_at) AS DATE), DATE '2020-09-08') > 7
