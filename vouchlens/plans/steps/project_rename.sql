SELECT id AS lead_log_id,
       nullif(lead_id, '') AS lead_id,
       nullif(source_category, '') AS lead_source_category,
       @local(instant, zone_name) AS lead_created_at,
       nullif(preferred_location, '') AS preferred_location,
       nullif(timezone_location, '') AS timezone_location,
       nullif(current_status, '') AS lead_status
FROM (SELECT *, @time(created_at) AS instant, @zone(timezone_location) AS zone_name FROM lead_logs)
