SELECT g.c_qu, g.hour_start, if(h.hour_start = g.hour_start, h.k, NULL) AS k, h.k AS last_k,
       datediff('hour', h.hour_start, g.hour_start)::INT AS age_hours
FROM (SELECT c_qu, unnest(range(TIMESTAMP '2023-12-28', TIMESTAMP '2024-01-18', INTERVAL 1 HOUR))
             AS hour_start FROM zones) g
ASOF LEFT JOIN (FROM zone_hours WHERE hour_start >= '2023-12-28') h
    ON g.c_qu = h.c_qu AND g.hour_start >= h.hour_start
