-- uses: impute_pre_departure AS located, located_with_airport_features
SELECT row_id, origin_cluster, dest_cluster, origin_importance, dest_importance, distance_km,
       origin_state, destination_state, same_state
FROM located_with_airport_features
