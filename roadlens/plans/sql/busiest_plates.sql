WITH docs AS (
    SELECT * FROM position_reports
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY stored_at) = 1
),
c AS (SELECT plate, CAST(count(*) AS BIGINT) AS reports, CAST(count(DISTINCT highway) AS BIGINT) AS highways
      FROM docs WHERE plate IS NOT NULL GROUP BY plate),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY reports DESC, plate) AS INTEGER) AS rank FROM c)
SELECT plate, reports, highways, rank FROM r WHERE rank <= 20
