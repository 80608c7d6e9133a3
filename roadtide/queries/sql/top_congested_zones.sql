SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY k DESC, c_qu)::INT AS rank_no,
       c_qu, l_qu, k, risk
FROM zone_hours JOIN zone_register USING (c_qu) QUALIFY rank_no <= 10
