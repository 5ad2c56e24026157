SELECT unnest(range(1, 13))::INT AS flight_month, unnest([1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1]) AS season
