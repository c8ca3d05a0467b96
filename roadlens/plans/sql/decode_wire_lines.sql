WITH f AS (
    SELECT delivery_tag, received_at AT TIME ZONE 'UTC' AS received_at, value, string_split(value, ',') AS p FROM wire_lines
),
t AS (
    SELECT *, len(p) AS n,
           CASE WHEN len(p) = 6 AND regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(p[3] AS DOUBLE) END AS t,
           CASE WHEN len(p) = 6 AND regexp_full_match(p[4], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(p[4]) AS INTEGER) END AS l,
           CASE WHEN len(p) = 6 AND regexp_full_match(p[5], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(p[5]) AS INTEGER) END AS d
    FROM f
),
r AS (
    SELECT *, CASE WHEN n <> 6 THEN 'fields' WHEN p[1] = '' THEN 'highway' WHEN p[2] = '' THEN 'plate'
                   WHEN t IS NULL OR NOT isfinite(t) THEN 'unix_time' WHEN l IS NULL THEN 'lane'
                   WHEN d IS NULL THEN 'dist' WHEN p[6] NOT IN ('True', 'False') THEN 'in_lane' END AS reason
    FROM t
)
SELECT delivery_tag, received_at, p[1] AS highway, p[2] AS plate, t AS unix_time, l AS lane, d AS dist,
       p[6] = 'True' AS in_lane
FROM r WHERE reason IS NULL
