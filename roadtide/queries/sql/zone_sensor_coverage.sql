SELECT c_qu, count(DISTINCT iu_ac) AS n_segments,
       count(DISTINCT iu_ac) FILTER (iu_ac IN (SELECT iu_ac FROM typed WHERE measure IS NOT NULL))
           AS n_measured,
       n_measured / nullif(n_segments, 0) AS share
FROM zones LEFT JOIN (FROM segments JOIN located USING (geo_point_2d)) USING (c_qu)
GROUP BY c_qu
