-- Row counts of the two score tables (independent of the cluster labels).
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
per_hotel AS (
    SELECT b.id, avg(c.avg_price) AS avg_price, max(c.longitude_mapping) AS longitude_mapping,
           max(c.latitude_mapping) AS latitude_mapping,
           list({'provider': c.domain_id, 'price': c.avg_price, 'url': c.url}
                ORDER BY c.domain_id, c.url, c.avg_price) AS suggest
    FROM bridge b JOIN clean_listings c USING (domain_id, domain_hotel_id) GROUP BY b.id),
offers AS (
    SELECT r.id, r.name, r.address, r.province_name, r.district_name, r.street_name, r.logo,
           r.star_number, r.checkin_time, r.checkout_time, r.overall_score, r.description,
           p.avg_price, r.longitude, r.latitude, p.longitude_mapping, p.latitude_mapping, p.suggest
    FROM roots r JOIN per_hotel p USING (id)),
fixed AS (
    SELECT *, CASE WHEN latitude < 8 OR latitude > 24 THEN latitude_mapping ELSE latitude END AS lat
    FROM offers
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
      AND longitude_mapping IS NOT NULL AND latitude_mapping IS NOT NULL),
repaired AS (
    SELECT id, name, address, province_name, district_name, street_name, logo, star_number,
           checkin_time, checkout_time, overall_score, description, avg_price, longitude,
           lat AS latitude, suggest
    FROM fixed WHERE longitude > 102 AND longitude < 115 AND lat > 8 AND lat < 25),
mapped AS (
    SELECT b.id FROM hotel_review r JOIN bridge b USING (domain_id, domain_hotel_id)),
consolidated AS (
    SELECT h.id, h.name, h.address, h.province_name, h.district_name, h.street_name, h.logo,
           h.star_number, h.checkin_time, h.checkout_time, h.overall_score, h.description,
           h.avg_price, h.longitude, h.latitude, c.review_count, h.suggest
    FROM repaired h JOIN (SELECT id, count(*) AS review_count FROM mapped GROUP BY id) c USING (id)),
services AS (
    SELECT b.id, max(tours) AS tours, max(night_club) AS night_club, max(relax_spa) AS relax_spa, max(relax_massage) AS relax_massage, max(relax_steam_room) AS relax_steam_room, max(relax_outdoor_pool) AS relax_outdoor_pool, max(relax_sauna) AS relax_sauna, max(cleanliness_score) AS cleanliness_score, max(sleep_quality_score) AS sleep_quality_score, max(meal_score) AS meal_score, max(location_score) AS location_score, max(service_score) AS service_score, max(currency_exchange) AS currency_exchange, max(room_service_24_hour) AS room_service_24_hour, max(elevator) AS elevator, max(safely_deposit_boxed) AS safely_deposit_boxed, max(luggage_storage) AS luggage_storage, max(poolside_bar) AS poolside_bar, max(airport_transfer) AS airport_transfer, max(restaurants) AS restaurants, max(concierge) AS concierge, max(shops) AS shops, max(meeting_facilities) AS meeting_facilities, max(baby_sitting) AS baby_sitting, max(facilities_for_disabled_guests) AS facilities_for_disabled_guests, max(private_beach) AS private_beach, max(front_desk_24_hour) AS front_desk_24_hour, max(bar) AS bar, max(laundry_service) AS laundry_service, max(shuttle_room) AS shuttle_room
    FROM bridge b JOIN hotel_quality q ON q.hotel_id = b.hotel_id
    JOIN hotel_facility f ON f.hotel_id = b.hotel_id GROUP BY b.id),
ranked AS (SELECT c.* FROM consolidated c WHERE c.id IN (SELECT id FROM services))
SELECT 'mapping_review_score' AS table_name, (SELECT count(*) FROM consolidated) AS row_count
UNION ALL SELECT 'service_price_score', (SELECT count(*) FROM ranked)
