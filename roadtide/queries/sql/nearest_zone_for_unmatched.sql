WITH strays AS (
    SELECT iu_ac, geo_point_2d, lat, lon FROM lookup JOIN points USING (geo_point_2d)
    WHERE iu_ac IS NOT NULL AND c_qu IS NULL
),
gaps AS (
    SELECT iu_ac, geo_point_2d, c_qu, zone_ord,
           (x1 - lon) * cos(radians(lat)) AS x, y1 - lat AS y,
           (x2 - x1) * cos(radians(lat)) AS dx, y2 - y1 AS dy,
           if(dx = 0 AND dy = 0, 0, least(greatest(-(x * dx + y * dy) / (dx ^ 2 + dy ^ 2), 0), 1)) AS t,
           floor(111195 * sqrt((x + t * dx) ^ 2 + (y + t * dy) ^ 2) + 0.5) AS gap
    FROM strays JOIN edges ON lat BETWEEN least(y1, y2) - 0.005 AND greatest(y1, y2) + 0.005
)
SELECT iu_ac, geo_point_2d, first(c_qu ORDER BY gap, zone_ord) AS c_qu, min(gap)::INT AS gap_m
FROM strays LEFT JOIN (FROM gaps WHERE gap <= 500) USING (iu_ac, geo_point_2d)
GROUP BY ALL
