WITH shifted AS (
    SELECT c_qu, ring[1][1] AS x0, ring[1][2] AS y0,
           x1 - x0 AS ax, y1 - y0 AS ay, x2 - x0 AS zx, y2 - y0 AS zy, ax * zy - zx * ay AS twice_area
    FROM edges JOIN rings USING (c_qu)
)
SELECT c_qu, lat, lon, area
FROM zones LEFT JOIN (
    SELECT c_qu, y0 + sum((ay + zy) * twice_area) / (3 * sum(twice_area)) AS lat,
           x0 + sum((ax + zx) * twice_area) / (3 * sum(twice_area)) AS lon,
           abs(sum(twice_area)) / 2 AS area
    FROM shifted GROUP BY c_qu, x0, y0 HAVING area >= 1e-12
) USING (c_qu)
