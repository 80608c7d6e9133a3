SELECT hour_start, count(*) FILTER (risk = 0) AS n_green, count(*) FILTER (risk = 1) AS n_yellow,
       count(*) FILTER (risk = 2) AS n_orange, count(*) FILTER (risk = 3) AS n_red,
       (SELECT count(*) FROM zones) - count(*) AS n_blank
FROM zone_hours GROUP BY hour_start
