-- Hotels similar to those a user clicked or booked.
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
    WHERE m.id IN (SELECT id FROM roots)),
chosen AS (
    SELECT DISTINCT session_id, user_id, hotel_id AS id FROM hotel_logging
    WHERE hotel_id IN (SELECT id FROM bridge) AND lower(trim(action_name, ' ')) IN ('click', 'book')),
visits AS (SELECT DISTINCT session_id, id FROM chosen WHERE session_id IS NOT NULL),
sessions AS (SELECT id, count(*) AS n FROM visits GROUP BY id),
common AS (
    SELECT a.id, b.id AS similar_id, count(*) AS common_sessions
    FROM visits a JOIN visits b ON a.session_id = b.session_id AND a.id <> b.id GROUP BY a.id, b.id),
scored AS (
    SELECT c.*, common_sessions / (s.n + t.n - common_sessions) AS similarity
    FROM common c JOIN sessions s ON s.id = c.id JOIN sessions t ON t.id = c.similar_id),
similar_hotels AS (
    SELECT id, CAST(position AS INTEGER) AS position, similar_id, common_sessions, similarity
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, similar_id) AS position FROM scored)
    WHERE position <= 10),
history AS (SELECT DISTINCT user_id, id FROM chosen WHERE user_id IS NOT NULL),
candidates AS (
    SELECT user_id, similar_id AS id, h.id AS because_id, similarity AS score,
           row_number() OVER (PARTITION BY user_id, similar_id ORDER BY similarity DESC, h.id) AS rn
    FROM history h JOIN similar_hotels s ON s.id = h.id
    WHERE (user_id, similar_id) NOT IN (SELECT (user_id, id) FROM history))
SELECT user_id, CAST(position AS INTEGER) AS position, id, because_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, id) AS position
      FROM candidates WHERE rn = 1)
WHERE position <= 10
