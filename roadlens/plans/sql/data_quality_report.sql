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
)
,
rows AS (SELECT highway, CAST(count(*) AS BIGINT) AS rows FROM position_reports GROUP BY highway),
per_doc AS (
    SELECT d.highway, CAST(count(*) AS BIGINT) AS documents,
           CAST(count(*) FILTER (WHERE plate IS NULL) AS BIGINT) AS null_plate,
           CAST(count(*) FILTER (WHERE unix_time IS NULL) AS BIGINT) AS null_time,
           CAST(count(*) FILTER (WHERE lane IS NULL) AS BIGINT) AS null_lane,
           CAST(count(*) FILTER (WHERE dist IS NULL) AS BIGINT) AS null_dist,
           CAST(count(*) FILTER (WHERE in_lane IS NULL) AS BIGINT) AS null_in_lane,
           CASE WHEN max(h.lanes) IS NOT NULL
                THEN CAST(count(*) FILTER (WHERE lane < 0 OR lane >= h.lanes) AS BIGINT) END AS bad_lane
    FROM docs d LEFT JOIN highways h ON d.highway = h.highway GROUP BY d.highway
),
back AS (SELECT highway, CAST(count(*) AS BIGINT) AS n FROM pts WHERE prev_dist IS NOT NULL AND dist < prev_dist GROUP BY highway),
same AS (SELECT highway, CAST(count(*) AS BIGINT) AS n FROM pts WHERE unix_time = prev_unix_time GROUP BY highway),
content AS (
    SELECT highway, CAST(count(*) AS BIGINT) AS n
    FROM (SELECT DISTINCT highway, plate, unix_time, lane, dist, in_lane FROM position_reports) GROUP BY highway
)
SELECT r.highway, r.rows, p.documents, p.null_plate, p.null_time, p.null_lane, p.null_dist, p.null_in_lane, p.bad_lane,
       coalesce(b.n, 0) AS backward_steps, coalesce(s.n, 0) AS same_time, p.documents - c.n AS content_repeats
FROM rows r
LEFT JOIN per_doc p ON r.highway = p.highway
LEFT JOIN back b ON r.highway = b.highway
LEFT JOIN same s ON r.highway = s.highway
LEFT JOIN content c ON r.highway = c.highway
