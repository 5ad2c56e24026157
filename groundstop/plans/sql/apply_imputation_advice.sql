-- uses: csv_round_trip, raw_values AS profiled, column_profile
WITH fills AS (
  SELECT map_from_entries(list((column_name, CASE WHEN strategy LIKE 'median%' THEN p50
                                                  WHEN strategy LIKE 'mean%' THEN mean_value
                                                  WHEN strategy LIKE '%(binary)' THEN 0 END))) AS numbers,
         map_from_entries(list((column_name, CASE WHEN strategy LIKE '%(categorical)' THEN mode_text
                                                  WHEN strategy LIKE '%(free-text)' THEN '' END))) AS texts
  FROM column_profile
)
SELECT * EXCLUDE (numbers, texts) REPLACE (
  coalesce(tail_number, texts['tail_number']) AS tail_number,
  coalesce(scheduled_time, numbers['scheduled_time']) AS scheduled_time,
  coalesce(cancellation_reason, texts['cancellation_reason']) AS cancellation_reason,
  coalesce(air_system_delay, numbers['air_system_delay']) AS air_system_delay,
  coalesce(security_delay, numbers['security_delay']) AS security_delay,
  coalesce(airline_delay, numbers['airline_delay']) AS airline_delay,
  coalesce(late_aircraft_delay, numbers['late_aircraft_delay']) AS late_aircraft_delay,
  coalesce(weather_delay, numbers['weather_delay']) AS weather_delay,
  coalesce(scheduled_departure, numbers['scheduled_departure']) AS scheduled_departure,
  coalesce(departure_delay, numbers['departure_delay']) AS departure_delay,
  coalesce(taxi_out, numbers['taxi_out']) AS taxi_out,
  coalesce(block_overrun, numbers['block_overrun']) AS block_overrun,
  coalesce(diverted, numbers['diverted']) AS diverted,
  coalesce(remark, texts['remark']) AS remark,
  coalesce(spare_field, texts['spare_field']) AS spare_field)
FROM (SELECT *, (SELECT numbers FROM fills) AS numbers, (SELECT texts FROM fills) AS texts FROM csv_round_trip)
