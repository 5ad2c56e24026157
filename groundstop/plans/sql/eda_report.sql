-- uses: delay_values AS profiled, numeric_items, class_balance, cancellation_reasons, cancellation_hotspots
-- uses: monthly_cancellation_rate
SELECT 'overview' AS report_section, 'flights' AS subject, unnest(['rows', 'columns', 'no_reason']) AS item,
       unnest([count(*), 31, count(*) - count(cancellation_reason)])::DOUBLE AS figure
FROM flights
UNION ALL SELECT 'status', flight_status::VARCHAR, unnest(['count', 'share']), unnest([flight_count, flight_share])
FROM class_balance
UNION ALL SELECT 'reason', cancellation_reason, 'count', flight_count
FROM cancellation_reasons WHERE cancellation_reason IS NOT NULL
UNION ALL SELECT 'delay', * FROM numeric_items
UNION ALL SELECT 'hotspot', origin_airport, unnest(['count', 'rank']), unnest([cancelled, sort_rank])
FROM cancellation_hotspots
UNION ALL SELECT 'month', month_name, 'rate', cancellation_rate FROM monthly_cancellation_rate
