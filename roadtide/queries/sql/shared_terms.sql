-- The definitions that the other statements build on.
WITH
raw AS (
    SELECT nullif(COLUMNS(* EXCLUDE received_at), ''), received_at::TIMESTAMP AS received_at
    FROM readings
),
segments AS (SELECT nullif(COLUMNS(*), '') FROM road_segments),
zone_register AS (SELECT nullif(COLUMNS(* EXCLUDE zone_ord), ''), zone_ord FROM zones),

-- Downloads of both kinds, split into lines and fields.
attempts AS (
    SELECT * REPLACE (fetched_at::TIMESTAMP AS fetched_at), try(decode(body)) AS text
    FROM (
        SELECT 'readings' AS kind, ['iu_ac', 't_1h', 'k', 'geo_point_2d'] AS required, *
        FROM reading_exports
        UNION ALL BY NAME
        SELECT 'zones' AS kind, ['c_qu', 'l_qu', 'c_ar', 'geom', 'geom_x_y'] AS required, *
        FROM zone_exports
    )
),
body_lines AS (
    SELECT kind, fetch_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM (
        SELECT *, [l FOR l IN regexp_split_to_array(regexp_replace(text, '^\x{FEFF}', ''), '\r?\n')
                   IF l <> ''] AS lines
        FROM attempts
    )
),
line_fields AS (
    SELECT kind, fetch_id, record_no,
           regexp_full_match(fields[-1], '"([^"]|"")*') AS open_quote,
           [nullif(if(f LIKE '"%',
                      replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                          || regexp_replace(f, '^"(?:[^"]|"")*"?', ''),
                      f), '') FOR f IN fields] AS texts
    FROM (
        SELECT *, regexp_extract_all(';' || line, ';((?:"(?:[^"]|"")*)?[^;]*)', 1) AS fields
        FROM body_lines
    )
),
judged AS (
    SELECT attempts.*, texts AS header,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN body IS NOT NULL AND text IS NULL THEN 'bad_encoding'
                WHEN texts IS NULL THEN 'empty'
                WHEN NOT list_has_all(texts, required)
                  OR list_unique(texts) < list_count(texts) THEN 'bad_header'
                ELSE 'good' END AS verdict
    FROM attempts LEFT JOIN (FROM line_fields WHERE record_no = 0) USING (kind, fetch_id)
),
records AS (
    SELECT kind, fetch_id, feed_id, fetched_at, record_no::INT AS record_no,
           open_quote OR len(texts) <> len(header) AS broken,
           texts[list_position(header, 'iu_ac')] AS iu_ac,
           texts[list_position(header, 'road_name')] AS road_name,
           texts[list_position(header, 't_1h')] AS t_1h,
           texts[list_position(header, 'flow')] AS flow,
           texts[list_position(header, 'k')] AS k,
           texts[list_position(header, 'geo_point_2d')] AS geo_point_2d,
           texts[list_position(header, 'note')] AS note,
           texts[list_position(header, 'c_qu')] AS c_qu,
           texts[list_position(header, 'l_qu')] AS l_qu,
           texts[list_position(header, 'c_ar')] AS c_ar,
           texts[list_position(header, 'geom')] AS geom,
           texts[list_position(header, 'geom_x_y')] AS geom_x_y,
           list_sort([field[1] || '=' || field[2] FOR field IN list_zip(header, texts)
                      IF field[1] NOT IN ('iu_ac', 'road_name', 't_1h', 'flow', 'k', 'geo_point_2d', 'note')
                      AND field[2] IS NOT NULL]) AS other_fields
    FROM judged JOIN line_fields USING (kind, fetch_id)
    WHERE verdict = 'good' AND record_no > 0
),

-- What each text in the tables means: an instant, a measure or a point.
instants AS (
    SELECT t_1h, try_cast(t_1h AS TIMESTAMPTZ)::TIMESTAMP AS ts
    FROM (SELECT t_1h FROM raw UNION SELECT t_1h FROM records
          UNION SELECT execution_date FROM reading_exports)
    WHERE ts IS NOT NULL AND regexp_full_match(t_1h,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
),
position_texts AS (
    SELECT geo_point_2d, string_split(geo_point_2d, ', ') AS pieces
    FROM (SELECT geo_point_2d FROM raw UNION SELECT geo_point_2d FROM segments
          UNION SELECT geo_point_2d FROM records UNION SELECT geom_x_y FROM zone_register)
),
numbers AS (
    SELECT text, try_cast(text AS DOUBLE) AS value, try_cast(text AS DECIMAL(18, 6)) AS measure
    FROM (SELECT k AS text FROM raw UNION SELECT k FROM records
          UNION SELECT unnest(pieces) FROM position_texts)
    WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND abs(value) < 1e12
),
measures AS (SELECT text AS k, measure FROM numbers),
points AS (
    SELECT geo_point_2d, a.value AS lat, b.value AS lon
    FROM position_texts JOIN numbers a ON a.text = pieces[1] JOIN numbers b ON b.text = pieces[2]
),
typed AS (
    SELECT *, date_trunc('hour', ts) AS hour_start, ts::DATE AS reading_date, ts::DATE + 1 AS run_date
    FROM raw LEFT JOIN instants USING (t_1h) LEFT JOIN measures USING (k)
    LEFT JOIN points USING (geo_point_2d)
),
stored AS (
    SELECT iu_ac, road_name, t_1h, flow, k, geo_point_2d, note, received_at,
           strftime(run_date, '%Y') AS year, strftime(run_date, '%m') AS month,
           strftime(run_date, '%d') AS day, run_date
    FROM typed WHERE ts IS NOT NULL
),
recent AS (FROM typed WHERE ts BETWEEN '2024-01-14 12:30:00' AND '2024-01-15 12:30:00'),

-- The downloads that count.
downloads AS (
    SELECT judged.*, if(ts IS NULL, NULL, try_cast(execution_date[:10] AS DATE)) AS run_date
    FROM judged LEFT JOIN instants ON execution_date = t_1h
),
winners AS (
    SELECT kind, fetch_id, feed_id, run_date FROM downloads
    WHERE verdict = 'good' AND (kind = 'zones' OR run_date IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY kind, feed_id, run_date
                               ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
winning_records AS (FROM records JOIN winners USING (kind, fetch_id, feed_id)),
downloaded_readings AS (
    FROM winning_records JOIN instants USING (t_1h) LEFT JOIN measures USING (k)
    WHERE kind = 'readings' AND NOT broken AND ts::DATE + 1 = run_date
),
downloaded_zones AS (
    SELECT row_number() OVER (ORDER BY feed_id, record_no) AS zone_ord,
           feed_id, c_qu, l_qu, c_ar, geom, geom_x_y
    FROM winning_records WHERE kind = 'zones' AND NOT broken
),
edition AS (
    FROM downloaded_zones WHERE c_qu IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c_qu ORDER BY zone_ord) = 1
),

-- Rings, edges and containment, for the register, the edition and the two merged.
all_zones AS (
    SELECT 'register' AS map, c_qu, c_ar, geom, zone_ord FROM zone_register
    UNION ALL SELECT 'edition', c_qu, c_ar, geom, zone_ord FROM edition
    UNION ALL
    SELECT 'merged', c_qu, NULL, if(e.zone_ord IS NULL, z.geom, e.geom),
           coalesce(z.zone_ord, e.zone_ord + (SELECT coalesce(max(zone_ord), 0) FROM zones))
    FROM zone_register z FULL JOIN edition e USING (c_qu)
),
all_rings AS (
    SELECT * EXCLUDE (member), try_cast(member AS DOUBLE[][]) AS ring
    FROM (SELECT *, try_cast(geom AS JSON) -> '$.coordinates[0]' AS member FROM all_zones)
    WHERE regexp_full_match(member::VARCHAR, '\[(\[[-+.\deE]+(,[-+.\deE]+)+\],?){3,}\]')
),
all_edges AS (
    SELECT map, c_qu, c_ar, zone_ord, i, ring[i][1] AS x1, ring[i][2] AS y1,
           ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
    FROM (SELECT *, generate_subscripts(ring, 1) AS i FROM all_rings)
),
all_containing AS (
    SELECT map, geo_point_2d, c_qu, c_ar, zone_ord
    FROM points JOIN all_edges ON least(y1, y2) <= lat AND lat < greatest(y1, y2)
    WHERE lon < if(y1 < y2, x1 + (lat - y1) * (x2 - x1) / (y2 - y1),
                            x2 + (lat - y2) * (x1 - x2) / (y1 - y2))
    GROUP BY ALL HAVING count(*) % 2 = 1
),
all_located AS (
    SELECT map, geo_point_2d, first(c_qu ORDER BY zone_ord) AS c_qu,
           first(c_ar ORDER BY zone_ord) AS c_ar, count(*)::INT AS n_matches
    FROM all_containing GROUP BY ALL
),
rings AS (FROM all_rings WHERE map = 'register'),
edges AS (FROM all_edges WHERE map = 'register'),
containing AS (FROM all_containing WHERE map = 'register'),
located AS (FROM all_located WHERE map = 'register'),
common_edges AS (
    SELECT DISTINCT a.c_qu, b.c_qu AS neighbour, ends
    FROM (SELECT c_qu, list_sort([[x1, y1], [x2, y2]]) AS ends FROM edges) a
    JOIN (SELECT c_qu, list_sort([[x1, y1], [x2, y2]]) AS ends FROM edges) b USING (ends)
    WHERE a.c_qu <> b.c_qu AND ends[1] <> ends[2]
),
neighbours AS (SELECT DISTINCT c_qu, neighbour FROM common_edges),

-- Readings in zones.
lookup AS (
    SELECT iu_ac, geo_point_2d, c_qu, c_ar
    FROM (SELECT DISTINCT iu_ac, geo_point_2d FROM raw) LEFT JOIN located USING (geo_point_2d)
),
placed AS (
    SELECT typed.* EXCLUDE (k), c_qu, c_ar FROM typed JOIN lookup USING (iu_ac)
    WHERE c_qu IS NOT NULL AND measure IS NOT NULL
),
classes(risk, colour, lowest, beyond) AS (
    VALUES (3, 'red', '-inf'::DOUBLE, 0), (0, 'green', 0, 15), (1, 'yellow', 15, 30),
           (2, 'orange', 30, 50), (3, 'red', 50, 'inf'::DOUBLE)
),
zone_means AS (
    FROM (SELECT t_1h, c_qu, c_ar, count(*) AS n, avg(measure) AS k
          FROM placed WHERE t_1h IS NOT NULL GROUP BY ALL)
    JOIN classes ON lowest <= k AND k < beyond
),
zone_hours AS (
    -- One division of whole numbers, because avg() can give equal means different last digits.
    FROM (SELECT c_qu, c_ar, hour_start, reading_date, count(*) AS n,
                 (sum(measure) * 1000000)::HUGEINT / (n * 1000000) AS k
          FROM placed WHERE ts IS NOT NULL GROUP BY ALL)
    JOIN classes ON lowest <= k AND k < beyond
),
sensor_hours AS (
    SELECT iu_ac, hour_start, (sum(measure) * 1000000)::HUGEINT / (count(measure) * 1000000) AS k
    FROM typed WHERE iu_ac IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
sites AS (
    SELECT iu_ac, geo_point_2d, lat, lon, avg(measure) AS k FROM typed
    WHERE iu_ac IS NOT NULL AND lat IS NOT NULL AND measure IS NOT NULL GROUP BY ALL
),
latest_versions AS (
    SELECT iu_ac, ts, measure, geo_point_2d, received_at
    FROM typed WHERE iu_ac IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iu_ac, ts
                               ORDER BY received_at DESC, measure DESC, geo_point_2d) = 1
)
