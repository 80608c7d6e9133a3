SELECT row_number() OVER (ORDER BY received_at, iu_ac, t_1h, k, geo_point_2d)::INT AS row_no,
       received_at, iu_ac, t_1h, k, geo_point_2d
FROM raw QUALIFY row_no <= 20
