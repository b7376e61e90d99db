SELECT DISTINCT * FROM {{zip_centroids}} WHERE zip_lat BETWEEN -90 AND 90 AND zip_lon BETWEEN -180 AND 180
