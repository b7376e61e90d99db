SELECT zip, station_id, distance_km FROM {{station_distances}} WHERE place = 1
