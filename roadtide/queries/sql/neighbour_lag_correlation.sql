SELECT a.c_qu, neighbour, lag_hours, count(*) AS n,
       if(min(a.k) < max(a.k) AND min(b.k) < max(b.k), corr(a.k, b.k), NULL) AS correlation
FROM (SELECT *, unnest([0, 1, 2]) AS lag_hours FROM neighbours) JOIN zone_hours a USING (c_qu)
JOIN zone_hours b ON b.c_qu = neighbour AND b.hour_start = a.hour_start + to_hours(lag_hours)
GROUP BY a.c_qu, neighbour, lag_hours HAVING count(*) >= 24
