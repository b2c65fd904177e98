-- uses: requests, submissions
SELECT trace_id, requested_at, ip, account_id, device, launch_id, checkout_id, is_entry
FROM requests
LEFT JOIN (SELECT trace_id, launch_id, checkout_id FROM submissions) USING (trace_id)
