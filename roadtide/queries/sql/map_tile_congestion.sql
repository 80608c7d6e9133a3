SELECT zoom, tile_x, tile_y, hour_start, n, k, risk
FROM (
    SELECT zoom, floor(2 ^ zoom * (lon + 180) / 360)::INT AS tile_x,
           floor(2 ^ zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS tile_y,
           hour_start, count(*) AS n, avg(measure) AS k
    FROM (SELECT *, unnest([10, 12, 14]) AS zoom FROM typed)
    WHERE ts IS NOT NULL AND measure IS NOT NULL AND abs(lat) <= 85 AND lon >= -180 AND lon < 180
    GROUP BY ALL
)
JOIN classes ON lowest <= k AND k < beyond
