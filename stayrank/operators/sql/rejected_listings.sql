-- Listings the cleaning drops, with the first failed rule.
WITH priced AS (SELECT DISTINCT domain_id, domain_hotel_id FROM hotel_price_daily),
flagged AS (
    SELECT m.id, m.domain_id, m.domain_hotel_id,
           CASE WHEN m.url IS NULL OR m.url = '' THEN 'bad_url'
                WHEN m.address IS NULL THEN 'no_address'
                WHEN p.domain_id IS NULL THEN 'no_price' END AS reason
    FROM hotel_mapping m LEFT JOIN priced p USING (domain_id, domain_hotel_id)),
survivors AS (
    SELECT *, row_number() OVER (PARTITION BY domain_id, domain_hotel_id ORDER BY id) AS rn
    FROM flagged WHERE reason IS NULL)
SELECT id, domain_id, domain_hotel_id, reason FROM flagged WHERE reason IS NOT NULL
UNION ALL
SELECT id, domain_id, domain_hotel_id, 'duplicate' FROM survivors WHERE rn > 1
