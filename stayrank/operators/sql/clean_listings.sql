-- Valid, unique, priced listings.
WITH prices AS (
    SELECT domain_id, domain_hotel_id, avg(final_amount_min) AS avg_price
    FROM hotel_price_daily GROUP BY domain_id, domain_hotel_id),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY domain_id, domain_hotel_id ORDER BY id) AS rn
        FROM hotel_mapping WHERE url <> '' AND address IS NOT NULL) WHERE rn = 1),
clean_listings AS (
    SELECT f.id AS hotel_id, f.domain_id, f.domain_hotel_id, f.name AS name_mapping,
           f.address AS address_mapping, f.url, f.longitude AS longitude_mapping,
           f.latitude AS latitude_mapping, f.star_number AS star_mapping,
           f.overall_score AS overall_mapping, f.checkin_time AS checkin_mapping,
           f.checkout_time AS checkout_mapping, p.avg_price
    FROM firsts f JOIN prices p USING (domain_id, domain_hotel_id))
SELECT * FROM clean_listings
