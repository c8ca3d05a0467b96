WITH docs AS (
    SELECT * FROM position_reports
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY stored_at) = 1
)
SELECT _id, highway, plate, in_lane, unix_time, lane, dist,
       make_timestamp(CAST(floor(unix_time * 1000000.0) AS BIGINT)) AS event_time
FROM docs
