WITH docs AS (
    SELECT * FROM position_reports
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY stored_at) = 1
)
SELECT highway, CAST(floor(unix_time / 3600) AS BIGINT) * 3600 AS hour,
       CAST(count(*) AS BIGINT) AS reports,
       CAST(count(DISTINCT plate) AS BIGINT) AS vehicles,
       CAST(count(*) FILTER (WHERE in_lane = false) AS BIGINT) AS exits,
       CAST(count(*) FILTER (WHERE epoch_us(stored_at) / 1000000.0 - unix_time > 60) AS BIGINT) AS late_reports
FROM docs WHERE unix_time IS NOT NULL
GROUP BY ALL
