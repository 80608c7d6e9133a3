SELECT iu_ac, geo_point_2d, lookup.c_qu AS c_qu_before, merged.c_qu AS c_qu_after
FROM lookup LEFT JOIN (FROM all_located WHERE map = 'merged') merged USING (geo_point_2d)
WHERE c_qu_before IS DISTINCT FROM c_qu_after
