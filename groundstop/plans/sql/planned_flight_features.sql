-- uses: filled_plans AS located, located_with_airport_features, calendar_days, seasons, airline_features
SELECT plan_id, day_of_week, season, is_weekend, scheduled_time, distance_km, airline_cancellation_rate,
       airline_flight_count, origin_cluster, dest_cluster, origin_importance, dest_importance, same_state
FROM located_with_airport_features
LEFT JOIN calendar_days USING (flight_month, flight_day)
LEFT JOIN seasons USING (flight_month)
JOIN airline_features USING (plan_id)
