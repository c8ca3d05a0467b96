WITH e AS (
    SELECT change_seq, body
    FROM (SELECT change_seq, CASE WHEN json_valid(body) THEN body END AS body FROM position_changes)
    WHERE json_type(body, '$.fullDocument') = 'OBJECT'
),
f AS (
    SELECT change_seq,
           json_extract_string(body, '$.fullDocument._id') AS _id,
           json_extract_string(body, '$.fullDocument.highway') AS highway,
           json_extract_string(body, '$.fullDocument.plate') AS plate,
           json_extract_string(body, '$.fullDocument.in_lane') AS in_lane,
           TRY_CAST(trim(json_extract_string(body, '$.fullDocument.unix_time')) AS DOUBLE) AS t,
           json_extract_string(body, '$.fullDocument.lane') AS lane,
           json_extract_string(body, '$.fullDocument.dist') AS dist
    FROM e
)
SELECT change_seq, _id, highway, plate,
       CASE in_lane WHEN 'True' THEN true WHEN 'False' THEN false END AS in_lane,
       CASE WHEN isfinite(t) THEN t END AS unix_time,
       CASE WHEN regexp_full_match(lane, '[+-]?[0-9]+(\.0*)?') THEN CAST(CAST(lane AS DOUBLE) AS INTEGER) END AS lane,
       CASE WHEN regexp_full_match(dist, '[+-]?[0-9]+(\.0*)?') THEN CAST(CAST(dist AS DOUBLE) AS INTEGER) END AS dist
FROM f
