WITH places AS (
    SELECT DISTINCT iu_ac, geo_point_2d, lat, lon FROM segments JOIN points USING (geo_point_2d)
    WHERE iu_ac IS NOT NULL
),
nearest AS (
    SELECT p.iu_ac, p.geo_point_2d, s.iu_ac AS site, s.k AS level,
           2 * 6371000 * asin(sqrt(sin(radians(s.lat - p.lat) / 2) ^ 2 + abs(cos(radians(p.lat))
               * cos(radians(s.lat))) * sin(radians(s.lon - p.lon) / 2) ^ 2)) AS distance,
           row_number() OVER (PARTITION BY p.iu_ac, p.geo_point_2d
                              ORDER BY distance, s.iu_ac, s.geo_point_2d) AS rank_no
    FROM places p JOIN sites s ON s.lat BETWEEN p.lat - 0.01 AND p.lat + 0.01
    WHERE greatest(abs(p.lat), abs(s.lat)) <= 90 AND greatest(abs(p.lon), abs(s.lon)) <= 180
      AND distance <= 1000
    QUALIFY rank_no <= 3
)
SELECT iu_ac, geo_point_2d, count(site)::INT AS n_sites, arg_min(site, rank_no) AS nearest_iu_ac,
       sum(level / greatest(distance, 1) ^ 2) / sum(1 / greatest(distance, 1) ^ 2) AS k
FROM places LEFT JOIN nearest USING (iu_ac, geo_point_2d)
GROUP BY ALL
