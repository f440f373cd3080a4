-- needs: accepted_payloads
WITH o AS (
    SELECT payload_id, target, batch_time,
           max(batch_time) OVER (PARTITION BY target ORDER BY received_at, payload_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM accepted_payloads
)
SELECT payload_id, target, batch_time, newest_before FROM o WHERE batch_time < newest_before
