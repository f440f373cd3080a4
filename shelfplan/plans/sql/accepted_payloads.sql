-- needs: payload_validation_quarantine
SELECT p.*, coalesce(CAST(try_strptime(trim(p.update_date), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP), p.received_at) AS batch_time
FROM payloads p JOIN payload_validation_quarantine q USING (payload_id) WHERE q.accepted
