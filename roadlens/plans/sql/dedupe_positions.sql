SELECT highway, plate, unix_time, lane, dist, in_lane, min(_id) AS _id,
       min(stored_at) AT TIME ZONE 'UTC' AS stored_at, CAST(count(DISTINCT _id) AS BIGINT) AS copies
FROM position_reports
GROUP BY highway, plate, unix_time, lane, dist, in_lane
