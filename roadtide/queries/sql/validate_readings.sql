SELECT iu_ac, t_1h, k, geo_point_2d, ts, measure::DOUBLE AS measure, lat, lon,
       CASE WHEN iu_ac IS NULL THEN 'no_sensor' WHEN ts IS NULL THEN 'bad_time'
            WHEN k IS NULL THEN 'missing_measure' WHEN measure IS NULL THEN 'bad_measure'
            WHEN lat IS NULL THEN 'bad_position' ELSE 'ok' END AS verdict
FROM typed
