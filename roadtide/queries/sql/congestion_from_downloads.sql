SELECT t_1h, c_qu, c_ar, k, risk
FROM (
    SELECT t_1h, z.c_qu, z.c_ar, avg(measure) AS k
    FROM (SELECT DISTINCT iu_ac, geo_point_2d FROM downloaded_readings)
    JOIN all_located z USING (geo_point_2d)
    JOIN downloaded_readings USING (iu_ac)
    WHERE map = 'edition'
    GROUP BY ALL
)
JOIN classes ON lowest <= k AND k < beyond
