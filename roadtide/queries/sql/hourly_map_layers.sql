SELECT t_1h, 'Paris : ' || split_part(replace(t_1h, 'T', ' '), '+', 1) AS title, c_qu,
       row_number() OVER (PARTITION BY t_1h ORDER BY c_qu)::INT AS draw_order, k, risk, colour, geom
FROM (
    SELECT t_1h, c_qu, avg(measure) AS k
    FROM (SELECT DISTINCT iu_ac, geo_point_2d FROM recent) JOIN located USING (geo_point_2d)
    JOIN recent USING (iu_ac)
    GROUP BY ALL
)
JOIN classes ON lowest <= k AND k < beyond
JOIN zone_register USING (c_qu)
