SELECT fetch_id, record_no, iu_ac, road_name, t_1h, k, geo_point_2d, broken
FROM records WHERE kind = 'readings'
