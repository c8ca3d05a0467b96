SELECT value, CAST(count(*) AS BIGINT) AS deliveries,
       min(received_at) AT TIME ZONE 'UTC' AS first_received, max(received_at) AT TIME ZONE 'UTC' AS last_received
FROM wire_lines GROUP BY value HAVING count(*) >= 2
