SELECT c_qu, e.l_qu, e.c_ar, e.geom, e.geom_x_y,
       CASE WHEN z.zone_ord IS NULL THEN 'inserted'
            WHEN [e.l_qu, e.c_ar, e.geom, e.geom_x_y]
                 IS DISTINCT FROM [z.l_qu, z.c_ar, z.geom, z.geom_x_y] THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM edition e LEFT JOIN zone_register z USING (c_qu)
UNION ALL
SELECT c_qu, l_qu, c_ar, geom, geom_x_y, 'kept' FROM zone_register ANTI JOIN edition USING (c_qu)
