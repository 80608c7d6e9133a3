SELECT DISTINCT t_1h, 'Paris : ' || split_part(replace(t_1h, 'T', ' '), '+', 1) AS title
FROM zone_means
