-- uses: unify_airport_codes
SELECT names.iata_code AS code, airport_name, airports.iata_code, city, state_code,
       nullif(latitude::VARCHAR::DOUBLE, 'NaN') AS latitude, nullif(longitude::VARCHAR::DOUBLE, 'NaN') AS longitude
FROM unify_airport_codes AS names LEFT JOIN airports ON airports.iata_code = names.iata_code
WHERE chosen
