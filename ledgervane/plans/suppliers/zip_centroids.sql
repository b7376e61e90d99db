SELECT right('00000' || trim(geoid, ' ')[:5], 5) AS zip, intptlat AS zip_lat, intptlong AS zip_lon
FROM zip_gazetteer
WHERE geoid IS NOT NULL
