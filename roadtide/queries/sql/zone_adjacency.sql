SELECT c_qu, neighbour, count(*)::INT AS n_edges,
       sum(if(greatest(abs(y1), abs(y2)) <= 90 AND greatest(abs(x1), abs(x2)) <= 180,
              2 * 6371000 * asin(sqrt(sin(radians(y2 - y1) / 2) ^ 2
                  + cos(radians(y1)) * cos(radians(y2)) * sin(radians(x2 - x1) / 2) ^ 2)),
              0)) AS border_m
FROM (SELECT *, ends[1][1] AS x1, ends[1][2] AS y1, ends[2][1] AS x2, ends[2][2] AS y2
      FROM common_edges WHERE c_qu < neighbour)
GROUP BY ALL
