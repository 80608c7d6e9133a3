WITH exact AS (SELECT c_qu, COLUMNS('^[xy][12]$')::DECIMAL(19, 12) FROM edges),
crossing AS (
    SELECT c_qu FROM exact a JOIN exact b USING (c_qu)
    WHERE sign((a.x2 - a.x1) * (b.y1 - a.y1) - (b.x1 - a.x1) * (a.y2 - a.y1))
        * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (b.x2 - a.x1) * (a.y2 - a.y1)) < 0
      AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (a.x1 - b.x1) * (b.y2 - b.y1))
        * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (a.x2 - b.x1) * (b.y2 - b.y1)) < 0
)
SELECT c_qu,
       CASE WHEN z.geom IS NULL THEN 'missing'
            WHEN json_type(try_cast(z.geom AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN ring IS NULL THEN 'no_ring' ELSE 'ok' END AS verdict,
       len(ring)::INT AS n_vertices,
       json_array_length(rings.geom, '$.coordinates')::INT - 1 AS n_holes,
       ring[1][:2] = ring[-1][:2] AS closed,
       if(ring IS NULL, NULL, c_qu IN (FROM crossing)) AS self_crossing,
       if(ring IS NULL, NULL,
          EXISTS (FROM containing c WHERE c.c_qu = z.c_qu AND geo_point_2d = geom_x_y)) AS label_inside
FROM zone_register z LEFT JOIN rings USING (c_qu)
