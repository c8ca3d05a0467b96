WITH docs AS (
    SELECT * FROM position_reports
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY stored_at) = 1
),
kept AS (
    SELECT * FROM docs
    WHERE plate IS NOT NULL AND unix_time IS NOT NULL AND lane IS NOT NULL AND dist IS NOT NULL
),
ord AS (
    SELECT highway, plate, unix_time, dist, lane, in_lane, _id,
           lag(unix_time) OVER w AS pt, lag(dist) OVER w AS pd, lag(lane) OVER w AS pl,
           coalesce(lag(in_lane) OVER w = false, false) AS pe,
           row_number() OVER w AS seq
    FROM kept
    WINDOW w AS (PARTITION BY highway, plate ORDER BY unix_time, dist, lane, _id)
),
flag AS (
    SELECT *, (pt IS NULL OR pe OR unix_time - pt > 40) AS first_in_trip FROM ord
),
pts AS (
    SELECT *,
           sum(CASE WHEN first_in_trip THEN 1 ELSE 0 END)
               OVER (PARTITION BY highway, plate ORDER BY seq ROWS UNBOUNDED PRECEDING) AS trip,
           CASE WHEN NOT first_in_trip THEN pt END AS prev_unix_time,
           CASE WHEN NOT first_in_trip THEN pd END AS prev_dist,
           CASE WHEN NOT first_in_trip THEN pl END AS prev_lane
    FROM flag
),
moves AS (
    SELECT highway, size, prev_unix_time AS t0, unix_time AS t1, CAST(prev_dist AS DOUBLE) AS d0, CAST(dist AS DOUBLE) AS d1
    FROM pts JOIN highways USING (highway)
    WHERE unix_time > prev_unix_time AND dist >= prev_dist
),
sections AS (
    SELECT highway, size, section, least(section + 50, size) AS section_end
    FROM (SELECT highway, size, unnest(range(0, size, 50)) AS section FROM highways)
),
inside AS (
    -- When a vehicle is within a section, in seconds after the move's start.
    SELECT m.highway, section, section_end - section AS length, t0, t1, (d1 - d0) / (t1 - t0) AS v,
           CASE WHEN d1 > d0 THEN greatest(section - d0, 0) / (d1 - d0) * (t1 - t0) ELSE 0 END AS enter_s,
           CASE WHEN d1 > d0 THEN least((section_end - d0) / (d1 - d0), 1) * (t1 - t0) ELSE t1 - t0 END AS leave_s
    FROM moves m JOIN sections s ON m.highway = s.highway AND d0 < section_end AND (d1 > section OR d0 = d1 AND d0 >= section)
),
parts AS (
    SELECT highway, section, length, v, period,
           greatest(least(leave_s, period + 300 - t0) - greatest(enter_s, period - t0), 0) AS seconds
    FROM (SELECT *, unnest([CAST(floor(t0 / 300) * 300 AS BIGINT), CAST(floor(t0 / 300) * 300 + 300 AS BIGINT)]) AS period FROM inside)
)
SELECT highway, CAST(section AS INT) AS section, period, sum(seconds) AS seconds, sum(seconds * v) AS cells, sum(seconds * v) / sum(seconds) AS mean_speed,
       sum(seconds) / (300 * length) AS density, 3600 * sum(seconds * v) / (300 * length) AS flow
FROM parts GROUP BY highway, section, period, length HAVING sum(seconds) >= 0.01
