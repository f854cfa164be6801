-- Listings with several accepted candidates.
WITH matches AS (
    SELECT id AS table_id, hotel_id AS id, domain_id, domain_hotel_id, cosine_name, cosine_address,
           distance, similar_point, rank_point
    FROM (SELECT *, row_number() OVER (PARTITION BY domain_id, domain_hotel_id
                                       ORDER BY similar_point DESC, id) AS rn
          FROM cosine_hotel WHERE similar_point > 0.85 AND rank_point = 1) WHERE rn = 1)
SELECT a.domain_id, a.domain_hotel_id, a.candidates, a.distinct_hotels, m.id AS accepted_id
FROM (SELECT domain_id, domain_hotel_id, count(*) AS candidates, count(DISTINCT hotel_id) AS distinct_hotels
      FROM cosine_hotel WHERE similar_point > 0.85 AND rank_point = 1
      GROUP BY 1, 2 HAVING count(*) >= 2) a
JOIN matches m USING (domain_id, domain_hotel_id)
