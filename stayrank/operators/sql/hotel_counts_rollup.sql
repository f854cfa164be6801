-- Hotel counts with subtotals.
WITH roots AS (
    SELECT r.id, r.name, r.address, r.logo, r.longitude, r.latitude, r.star_number, r.checkin_time,
           r.checkout_time, r.overall_score, r.description, p.name AS province_name,
           d.name AS district_name, s.name AS street_name
    FROM roothotel_info r
    JOIN province p ON r.province_id = p.id
    LEFT JOIN district d ON d.id = r.district_id AND d.province_id = r.province_id
    LEFT JOIN street s ON s.id = r.street_id AND s.district_id = r.district_id
                      AND s.province_id = r.province_id)
SELECT CASE GROUPING(province_name, district_name, street_name)
           WHEN 0 THEN 'street' WHEN 1 THEN 'district' WHEN 3 THEN 'province' ELSE 'all' END AS level,
       province_name, district_name, street_name, count(*) AS hotels
FROM roots GROUP BY ROLLUP (province_name, district_name, street_name)
