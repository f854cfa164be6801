-- Final listing price table of the stream: mean crawled price per listing.
SELECT domain_id, domain_hotel_id, avg(final_amount_min) AS avg_price
FROM hotel_price_daily GROUP BY domain_id, domain_hotel_id
