-- Listings with zero prices or prices below 1/100 of their own median.
WITH medians AS (
    SELECT domain_id, domain_hotel_id, quantile_disc(final_amount_min, 0.5) AS median_price
    FROM hotel_price_daily WHERE final_amount_min > 0 GROUP BY 1, 2),
counted AS (
    SELECT p.domain_id, p.domain_hotel_id, count(*) AS crawls, any_value(m.median_price) AS median_price,
           count(*) FILTER (WHERE p.final_amount_min IS NULL) AS null_prices,
           count(*) FILTER (WHERE p.final_amount_min = 0) AS zero_prices,
           count(*) FILTER (WHERE p.final_amount_min > 0 AND p.final_amount_min < m.median_price / 100) AS tiny_prices
    FROM hotel_price_daily p LEFT JOIN medians m USING (domain_id, domain_hotel_id)
    GROUP BY 1, 2)
SELECT * FROM counted WHERE zero_prices > 0 OR tiny_prices > 0
