SELECT iu_ac, geo_point_2d, c_qu, min(received_at) AS first_received,
       max(received_at) AS last_received,
       CASE WHEN first_received >= '2024-01-08' THEN 'inserted'
            WHEN last_received < '2024-01-08' THEN 'kept' ELSE 'seen_again' END AS outcome
FROM raw LEFT JOIN located USING (geo_point_2d)
GROUP BY iu_ac, geo_point_2d, c_qu
