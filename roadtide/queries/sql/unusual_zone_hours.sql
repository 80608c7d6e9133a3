WITH slotted AS (SELECT *, (c_qu, hour(hour_start), isodow(hour_start) > 5) AS slot FROM zone_hours)
SELECT c_qu, hour_start, k, usual_k
FROM (SELECT *, median(k) OVER (PARTITION BY slot) AS usual_k FROM slotted)
WINDOW peers AS (PARTITION BY slot)
QUALIFY count(*) OVER peers >= 5
    AND abs(k - usual_k) > 4.4478 * median(abs(k - usual_k)) OVER peers + 0.000001
