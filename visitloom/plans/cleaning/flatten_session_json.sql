WITH decoded AS (
    -- include: decoded_exports.sql
)
SELECT * EXCLUDE (totals_newVisits, device_browser, unreadable) FROM decoded
