SELECT iu_ac, ts, ts::DATE::TIMESTAMP AS midnight, date_trunc('second', ts) AS whole_second
FROM typed WHERE ts IS NOT NULL
