SELECT c_qu, hour_start, n, n_sensors, k, risk
FROM (SELECT c_qu, hour_start, count(*) AS n, count(DISTINCT iu_ac) AS n_sensors, avg(measure) AS k
      FROM typed JOIN located USING (geo_point_2d)
      WHERE ts IS NOT NULL AND measure IS NOT NULL GROUP BY ALL)
JOIN classes ON lowest <= k AND k < beyond
