-- Cheapest positive listing per hotel.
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
    FROM firsts f JOIN prices p USING (domain_id, domain_hotel_id)),
roots AS (
    SELECT r.id, r.name, r.address, r.logo, r.longitude, r.latitude, r.star_number, r.checkin_time,
           r.checkout_time, r.overall_score, r.description, p.name AS province_name,
           d.name AS district_name, s.name AS street_name
    FROM roothotel_info r
    JOIN province p ON r.province_id = p.id
    LEFT JOIN district d ON d.id = r.district_id AND d.province_id = r.province_id
    LEFT JOIN street s ON s.id = r.street_id AND s.district_id = r.district_id
                      AND s.province_id = r.province_id),
matches AS (
    SELECT id AS table_id, hotel_id AS id, domain_id, domain_hotel_id, cosine_name, cosine_address,
           distance, similar_point, rank_point
    FROM (SELECT *, row_number() OVER (PARTITION BY domain_id, domain_hotel_id
                                       ORDER BY similar_point DESC, id) AS rn
          FROM cosine_hotel WHERE similar_point > 0.85 AND rank_point = 1) WHERE rn = 1),
bridge AS (
    SELECT m.table_id, m.id, c.hotel_id, m.domain_id, m.domain_hotel_id
    FROM matches m JOIN clean_listings c USING (domain_id, domain_hotel_id)
    WHERE m.id IN (SELECT id FROM roots))
SELECT id, domain_id, domain_hotel_id, url, avg_price FROM (
    SELECT b.id, c.domain_id, c.domain_hotel_id, c.url, c.avg_price,
           row_number() OVER (PARTITION BY b.id ORDER BY c.avg_price, c.domain_id, c.domain_hotel_id) AS rn
    FROM bridge b JOIN clean_listings c USING (domain_id, domain_hotel_id)
    WHERE c.avg_price > 0)
WHERE rn = 1
