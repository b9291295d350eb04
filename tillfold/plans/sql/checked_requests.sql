SELECT request_id, store_id, requested_at, command, coalesce(lang, 'en') AS lang,
       CASE WHEN regexp_full_match(week_end, '\d{4}-\d\d-\d\d') AND week_end NOT LIKE '0000%'
            THEN try_cast(week_end AS DATE) END AS last_day,
       CASE WHEN lang NOT IN ('en', 'sr')
              OR command NOT IN ('report', 'menu', 'social', 'all')
              OR week_end IS NOT NULL AND command IS DISTINCT FROM 'report'
              OR week_end != '' AND last_day IS NULL THEN 'rejected'
            WHEN command IS NULL THEN 'help'
            ELSE 'accepted' END AS status
FROM run_requests
