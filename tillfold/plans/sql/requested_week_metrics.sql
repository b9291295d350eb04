-- uses: week_figures
SELECT request_id, f.* EXCLUDE (detail)
FROM checked_requests r JOIN week_figures f ON f.store_id = r.store_id AND f.week_end = r.last_day
WHERE command = 'report'
