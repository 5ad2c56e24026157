-- The feature table under the stored clusters.
-- uses: impute_pre_departure AS located, located_with_airport_features, date_features, airline_stats
SELECT * FROM located_with_airport_features JOIN date_features USING (row_id) JOIN airline_stats USING (airline)
