SELECT feed_id, iu_ac, road_name, t_1h, flow, k, geo_point_2d, note,
       strftime(run_date, '%Y') AS year, strftime(run_date, '%m') AS month,
       strftime(run_date, '%d') AS day
FROM winning_records WHERE kind = 'readings'
