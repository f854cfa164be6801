-- Latest crawl per listing and check-in date.
SELECT domain_id, domain_hotel_id, checkin_date, final_amount_min, crawled_at FROM (
    SELECT *, row_number() OVER (PARTITION BY domain_id, domain_hotel_id, checkin_date
                                 ORDER BY crawled_at DESC, final_amount_min ASC NULLS LAST) AS rn
    FROM hotel_price_daily)
WHERE rn = 1
