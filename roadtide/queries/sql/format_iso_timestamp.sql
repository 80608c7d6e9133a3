SELECT iu_ac, ts, replace(ts::VARCHAR, ' ', 'T') || '+00:00' AS with_offset,
       replace(ts::VARCHAR, ' ', 'T') || 'Z' AS with_z
FROM typed WHERE ts IS NOT NULL
