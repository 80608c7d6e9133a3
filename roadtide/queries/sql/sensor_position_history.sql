WITH moves AS (
    FROM (SELECT iu_ac, ts, first(geo_point_2d ORDER BY received_at DESC, geo_point_2d) AS geo_point_2d
          FROM typed WHERE iu_ac IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL GROUP BY ALL)
    QUALIFY geo_point_2d IS DISTINCT FROM lag(geo_point_2d) OVER (PARTITION BY iu_ac ORDER BY ts)
)
SELECT iu_ac, ts AS valid_from, lead(ts) OVER (PARTITION BY iu_ac ORDER BY ts) AS valid_to,
       geo_point_2d, c_qu
FROM moves LEFT JOIN located USING (geo_point_2d)
