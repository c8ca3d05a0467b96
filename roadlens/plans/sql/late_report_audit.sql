WITH docs AS (
    SELECT * FROM position_reports
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY stored_at) = 1
),
d AS (
    SELECT highway, unix_time, epoch_us(stored_at) / 1000000.0 - unix_time AS delay,
           lag(unix_time) OVER (PARTITION BY highway ORDER BY stored_at, _id) AS prev
    FROM docs WHERE unix_time IS NOT NULL
)
SELECT highway, CAST(floor(unix_time / 3600) AS BIGINT) * 3600 AS hour, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE delay > 60) AS BIGINT) AS late_reports, max(delay) AS max_delay,
       CAST(count(*) FILTER (WHERE unix_time < prev) AS BIGINT) AS out_of_order
FROM d GROUP BY ALL
