WITH docs AS (
    SELECT * FROM position_reports
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY stored_at) = 1
),
c AS (SELECT highway, lane, CAST(count(*) AS BIGINT) AS reports FROM docs WHERE lane IS NOT NULL GROUP BY ALL)
SELECT highway, lane, reports, reports / sum(reports) OVER (PARTITION BY highway) AS share FROM c
