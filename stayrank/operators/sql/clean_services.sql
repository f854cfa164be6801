-- One row per distinct quality x facility pairing of a listing.
SELECT DISTINCT q.hotel_id, q.cleanliness_score, q.meal_score, q.location_score, q.sleep_quality_score, q.room_score, q.service_score, q.facility_score,
       f.currency_exchange, f.room_service_24_hour, f.elevator, f.safely_deposit_boxed, f.luggage_storage, f.poolside_bar, f.airport_transfer, f.restaurants, f.concierge, f.shops, f.meeting_facilities, f.baby_sitting, f.facilities_for_disabled_guests, f.private_beach, f.front_desk_24_hour, f.bar, f.laundry_service, f.shuttle_room, f.tours, f.night_club, f.relax_spa, f.relax_massage, f.relax_steam_room, f.relax_outdoor_pool, f.relax_sauna
FROM hotel_quality q JOIN hotel_facility f USING (hotel_id)
