-- Rows meeting each validation rule, per source table.
SELECT 'province' AS table_name, 'rows' AS rule, count(*) AS bad_rows FROM province
UNION ALL SELECT 'province', 'null_id', count(*) FILTER (WHERE id IS NULL) FROM province
UNION ALL SELECT 'province', 'null_name', count(*) FILTER (WHERE name IS NULL) FROM province
UNION ALL SELECT 'province', 'repeated_rows', (SELECT count(*) FROM province) - (SELECT count(*) FROM (SELECT DISTINCT * FROM province))
UNION ALL SELECT 'district' AS table_name, 'rows' AS rule, count(*) AS bad_rows FROM district
UNION ALL SELECT 'district', 'null_id', count(*) FILTER (WHERE id IS NULL) FROM district
UNION ALL SELECT 'district', 'null_province_id', count(*) FILTER (WHERE province_id IS NULL) FROM district
UNION ALL SELECT 'district', 'null_name', count(*) FILTER (WHERE name IS NULL) FROM district
UNION ALL SELECT 'district', 'repeated_rows', (SELECT count(*) FROM district) - (SELECT count(*) FROM (SELECT DISTINCT * FROM district))
UNION ALL SELECT 'street' AS table_name, 'rows' AS rule, count(*) AS bad_rows FROM street
UNION ALL SELECT 'street', 'null_id', count(*) FILTER (WHERE id IS NULL) FROM street
UNION ALL SELECT 'street', 'null_district_id', count(*) FILTER (WHERE district_id IS NULL) FROM street
UNION ALL SELECT 'street', 'null_province_id', count(*) FILTER (WHERE province_id IS NULL) FROM street
UNION ALL SELECT 'street', 'null_name', count(*) FILTER (WHERE name IS NULL) FROM street
UNION ALL SELECT 'street', 'repeated_rows', (SELECT count(*) FROM street) - (SELECT count(*) FROM (SELECT DISTINCT * FROM street))
UNION ALL SELECT 'roothotel_info' AS table_name, 'rows' AS rule, count(*) AS bad_rows FROM roothotel_info
UNION ALL SELECT 'roothotel_info', 'null_id', count(*) FILTER (WHERE id IS NULL) FROM roothotel_info
UNION ALL SELECT 'roothotel_info', 'null_name', count(*) FILTER (WHERE name IS NULL) FROM roothotel_info
UNION ALL SELECT 'roothotel_info', 'null_address', count(*) FILTER (WHERE address IS NULL) FROM roothotel_info
UNION ALL SELECT 'roothotel_info', 'null_logo', count(*) FILTER (WHERE logo IS NULL) FROM roothotel_info
UNION ALL SELECT 'roothotel_info', 'null_longitude', count(*) FILTER (WHERE longitude IS NULL) FROM roothotel_info
UNION ALL SELECT 'roothotel_info', 'null_latitude', count(*) FILTER (WHERE latitude IS NULL) FROM roothotel_info
UNION ALL SELECT 'roothotel_info', 'null_star_number', count(*) FILTER (WHERE star_number IS NULL) FROM roothotel_info
UNION ALL SELECT 'roothotel_info', 'null_checkin_time', count(*) FILTER (WHERE checkin_time IS NULL) FROM roothotel_info
UNION ALL SELECT 'roothotel_info', 'null_checkout_time', count(*) FILTER (WHERE checkout_time IS NULL) FROM roothotel_info
UNION ALL SELECT 'roothotel_info', 'null_overall_score', count(*) FILTER (WHERE overall_score IS NULL) FROM roothotel_info
UNION ALL SELECT 'roothotel_info', 'null_description', count(*) FILTER (WHERE description IS NULL) FROM roothotel_info
UNION ALL SELECT 'roothotel_info', 'null_province_id', count(*) FILTER (WHERE province_id IS NULL) FROM roothotel_info
UNION ALL SELECT 'roothotel_info', 'null_district_id', count(*) FILTER (WHERE district_id IS NULL) FROM roothotel_info
UNION ALL SELECT 'roothotel_info', 'null_street_id', count(*) FILTER (WHERE street_id IS NULL) FROM roothotel_info
UNION ALL SELECT 'roothotel_info', 'repeated_rows', (SELECT count(*) FROM roothotel_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM roothotel_info))
UNION ALL SELECT 'hotel_mapping' AS table_name, 'rows' AS rule, count(*) AS bad_rows FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'null_id', count(*) FILTER (WHERE id IS NULL) FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'null_domain_id', count(*) FILTER (WHERE domain_id IS NULL) FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'null_domain_hotel_id', count(*) FILTER (WHERE domain_hotel_id IS NULL) FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'null_name', count(*) FILTER (WHERE name IS NULL) FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'null_url', count(*) FILTER (WHERE url IS NULL) FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'null_longitude', count(*) FILTER (WHERE longitude IS NULL) FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'null_latitude', count(*) FILTER (WHERE latitude IS NULL) FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'null_address', count(*) FILTER (WHERE address IS NULL) FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'null_star_number', count(*) FILTER (WHERE star_number IS NULL) FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'null_overall_score', count(*) FILTER (WHERE overall_score IS NULL) FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'null_checkin_time', count(*) FILTER (WHERE checkin_time IS NULL) FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'null_checkout_time', count(*) FILTER (WHERE checkout_time IS NULL) FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'repeated_rows', (SELECT count(*) FROM hotel_mapping) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_mapping))
UNION ALL SELECT 'hotel_price_daily' AS table_name, 'rows' AS rule, count(*) AS bad_rows FROM hotel_price_daily
UNION ALL SELECT 'hotel_price_daily', 'null_domain_id', count(*) FILTER (WHERE domain_id IS NULL) FROM hotel_price_daily
UNION ALL SELECT 'hotel_price_daily', 'null_domain_hotel_id', count(*) FILTER (WHERE domain_hotel_id IS NULL) FROM hotel_price_daily
UNION ALL SELECT 'hotel_price_daily', 'null_checkin_date', count(*) FILTER (WHERE checkin_date IS NULL) FROM hotel_price_daily
UNION ALL SELECT 'hotel_price_daily', 'null_final_amount_min', count(*) FILTER (WHERE final_amount_min IS NULL) FROM hotel_price_daily
UNION ALL SELECT 'hotel_price_daily', 'null_crawled_at', count(*) FILTER (WHERE crawled_at IS NULL) FROM hotel_price_daily
UNION ALL SELECT 'hotel_price_daily', 'repeated_rows', (SELECT count(*) FROM hotel_price_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_price_daily))
UNION ALL SELECT 'cosine_hotel' AS table_name, 'rows' AS rule, count(*) AS bad_rows FROM cosine_hotel
UNION ALL SELECT 'cosine_hotel', 'null_id', count(*) FILTER (WHERE id IS NULL) FROM cosine_hotel
UNION ALL SELECT 'cosine_hotel', 'null_hotel_id', count(*) FILTER (WHERE hotel_id IS NULL) FROM cosine_hotel
UNION ALL SELECT 'cosine_hotel', 'null_domain_id', count(*) FILTER (WHERE domain_id IS NULL) FROM cosine_hotel
UNION ALL SELECT 'cosine_hotel', 'null_domain_hotel_id', count(*) FILTER (WHERE domain_hotel_id IS NULL) FROM cosine_hotel
UNION ALL SELECT 'cosine_hotel', 'null_cosine_name', count(*) FILTER (WHERE cosine_name IS NULL) FROM cosine_hotel
UNION ALL SELECT 'cosine_hotel', 'null_cosine_address', count(*) FILTER (WHERE cosine_address IS NULL) FROM cosine_hotel
UNION ALL SELECT 'cosine_hotel', 'null_distance', count(*) FILTER (WHERE distance IS NULL) FROM cosine_hotel
UNION ALL SELECT 'cosine_hotel', 'null_similar_point', count(*) FILTER (WHERE similar_point IS NULL) FROM cosine_hotel
UNION ALL SELECT 'cosine_hotel', 'null_rank_point', count(*) FILTER (WHERE rank_point IS NULL) FROM cosine_hotel
UNION ALL SELECT 'cosine_hotel', 'repeated_rows', (SELECT count(*) FROM cosine_hotel) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cosine_hotel))
UNION ALL SELECT 'hotel_quality' AS table_name, 'rows' AS rule, count(*) AS bad_rows FROM hotel_quality
UNION ALL SELECT 'hotel_quality', 'null_hotel_id', count(*) FILTER (WHERE hotel_id IS NULL) FROM hotel_quality
UNION ALL SELECT 'hotel_quality', 'null_cleanliness_score', count(*) FILTER (WHERE cleanliness_score IS NULL) FROM hotel_quality
UNION ALL SELECT 'hotel_quality', 'null_meal_score', count(*) FILTER (WHERE meal_score IS NULL) FROM hotel_quality
UNION ALL SELECT 'hotel_quality', 'null_location_score', count(*) FILTER (WHERE location_score IS NULL) FROM hotel_quality
UNION ALL SELECT 'hotel_quality', 'null_sleep_quality_score', count(*) FILTER (WHERE sleep_quality_score IS NULL) FROM hotel_quality
UNION ALL SELECT 'hotel_quality', 'null_room_score', count(*) FILTER (WHERE room_score IS NULL) FROM hotel_quality
UNION ALL SELECT 'hotel_quality', 'null_service_score', count(*) FILTER (WHERE service_score IS NULL) FROM hotel_quality
UNION ALL SELECT 'hotel_quality', 'null_facility_score', count(*) FILTER (WHERE facility_score IS NULL) FROM hotel_quality
UNION ALL SELECT 'hotel_quality', 'repeated_rows', (SELECT count(*) FROM hotel_quality) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_quality))
UNION ALL SELECT 'hotel_facility' AS table_name, 'rows' AS rule, count(*) AS bad_rows FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_hotel_id', count(*) FILTER (WHERE hotel_id IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_currency_exchange', count(*) FILTER (WHERE currency_exchange IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_room_service_24_hour', count(*) FILTER (WHERE room_service_24_hour IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_elevator', count(*) FILTER (WHERE elevator IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_safely_deposit_boxed', count(*) FILTER (WHERE safely_deposit_boxed IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_luggage_storage', count(*) FILTER (WHERE luggage_storage IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_poolside_bar', count(*) FILTER (WHERE poolside_bar IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_airport_transfer', count(*) FILTER (WHERE airport_transfer IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_restaurants', count(*) FILTER (WHERE restaurants IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_concierge', count(*) FILTER (WHERE concierge IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_shops', count(*) FILTER (WHERE shops IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_meeting_facilities', count(*) FILTER (WHERE meeting_facilities IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_baby_sitting', count(*) FILTER (WHERE baby_sitting IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_facilities_for_disabled_guests', count(*) FILTER (WHERE facilities_for_disabled_guests IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_private_beach', count(*) FILTER (WHERE private_beach IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_front_desk_24_hour', count(*) FILTER (WHERE front_desk_24_hour IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_bar', count(*) FILTER (WHERE bar IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_laundry_service', count(*) FILTER (WHERE laundry_service IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_shuttle_room', count(*) FILTER (WHERE shuttle_room IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_tours', count(*) FILTER (WHERE tours IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_night_club', count(*) FILTER (WHERE night_club IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_relax_spa', count(*) FILTER (WHERE relax_spa IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_relax_massage', count(*) FILTER (WHERE relax_massage IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_relax_steam_room', count(*) FILTER (WHERE relax_steam_room IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_relax_outdoor_pool', count(*) FILTER (WHERE relax_outdoor_pool IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'null_relax_sauna', count(*) FILTER (WHERE relax_sauna IS NULL) FROM hotel_facility
UNION ALL SELECT 'hotel_facility', 'repeated_rows', (SELECT count(*) FROM hotel_facility) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_facility))
UNION ALL SELECT 'hotel_review' AS table_name, 'rows' AS rule, count(*) AS bad_rows FROM hotel_review
UNION ALL SELECT 'hotel_review', 'null_id', count(*) FILTER (WHERE id IS NULL) FROM hotel_review
UNION ALL SELECT 'hotel_review', 'null_review_id', count(*) FILTER (WHERE review_id IS NULL) FROM hotel_review
UNION ALL SELECT 'hotel_review', 'null_domain_id', count(*) FILTER (WHERE domain_id IS NULL) FROM hotel_review
UNION ALL SELECT 'hotel_review', 'null_domain_hotel_id', count(*) FILTER (WHERE domain_hotel_id IS NULL) FROM hotel_review
UNION ALL SELECT 'hotel_review', 'null_review_datetime', count(*) FILTER (WHERE review_datetime IS NULL) FROM hotel_review
UNION ALL SELECT 'hotel_review', 'null_score', count(*) FILTER (WHERE score IS NULL) FROM hotel_review
UNION ALL SELECT 'hotel_review', 'null_username', count(*) FILTER (WHERE username IS NULL) FROM hotel_review
UNION ALL SELECT 'hotel_review', 'null_text', count(*) FILTER (WHERE text IS NULL) FROM hotel_review
UNION ALL SELECT 'hotel_review', 'repeated_rows', (SELECT count(*) FROM hotel_review) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_review))
UNION ALL SELECT 'hotel_logging' AS table_name, 'rows' AS rule, count(*) AS bad_rows FROM hotel_logging
UNION ALL SELECT 'hotel_logging', 'null_id', count(*) FILTER (WHERE id IS NULL) FROM hotel_logging
UNION ALL SELECT 'hotel_logging', 'null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM hotel_logging
UNION ALL SELECT 'hotel_logging', 'null_session_id', count(*) FILTER (WHERE session_id IS NULL) FROM hotel_logging
UNION ALL SELECT 'hotel_logging', 'null_action_name', count(*) FILTER (WHERE action_name IS NULL) FROM hotel_logging
UNION ALL SELECT 'hotel_logging', 'null_hotel_id', count(*) FILTER (WHERE hotel_id IS NULL) FROM hotel_logging
UNION ALL SELECT 'hotel_logging', 'null_rank_on_page', count(*) FILTER (WHERE rank_on_page IS NULL) FROM hotel_logging
UNION ALL SELECT 'hotel_logging', 'null_reviews_number', count(*) FILTER (WHERE reviews_number IS NULL) FROM hotel_logging
UNION ALL SELECT 'hotel_logging', 'null_star_number', count(*) FILTER (WHERE star_number IS NULL) FROM hotel_logging
UNION ALL SELECT 'hotel_logging', 'null_rating_level', count(*) FILTER (WHERE rating_level IS NULL) FROM hotel_logging
UNION ALL SELECT 'hotel_logging', 'null_overall_score', count(*) FILTER (WHERE overall_score IS NULL) FROM hotel_logging
UNION ALL SELECT 'hotel_logging', 'null_price', count(*) FILTER (WHERE price IS NULL) FROM hotel_logging
UNION ALL SELECT 'hotel_logging', 'null_created_at', count(*) FILTER (WHERE created_at IS NULL) FROM hotel_logging
UNION ALL SELECT 'hotel_logging', 'repeated_rows', (SELECT count(*) FROM hotel_logging) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_logging))
UNION ALL SELECT 'hotel_image' AS table_name, 'rows' AS rule, count(*) AS bad_rows FROM hotel_image
UNION ALL SELECT 'hotel_image', 'null_domain_id', count(*) FILTER (WHERE domain_id IS NULL) FROM hotel_image
UNION ALL SELECT 'hotel_image', 'null_domain_hotel_id', count(*) FILTER (WHERE domain_hotel_id IS NULL) FROM hotel_image
UNION ALL SELECT 'hotel_image', 'null_provider_url', count(*) FILTER (WHERE provider_url IS NULL) FROM hotel_image
UNION ALL SELECT 'hotel_image', 'repeated_rows', (SELECT count(*) FROM hotel_image) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_image))
UNION ALL SELECT 'hotel_mapping', 'bad_url', count(*) FILTER (WHERE url IS NULL OR url = '') FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'no_address', count(*) FILTER (WHERE address IS NULL) FROM hotel_mapping
UNION ALL SELECT 'cosine_hotel', 'accepted', count(*) FILTER (WHERE similar_point > 0.85 AND rank_point = 1) FROM cosine_hotel
UNION ALL SELECT 'hotel_logging', 'repeated_id', count(*) - count(DISTINCT id) FROM hotel_logging
UNION ALL SELECT 'roothotel_info', 'unknown_province', count(*) FROM roothotel_info WHERE province_id NOT IN (SELECT id FROM province)
