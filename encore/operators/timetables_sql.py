"""The reports of :mod:`encore.operators.timetables` as plain SQL (DuckDB dialect)."""

_LIVE = "SELECT * FROM gig WHERE gigstatus IS NOT NULL AND gigstatus <> 'Cancelled'"

REPAIR_TIMETABLES = f"""
WITH RECURSIVE slots AS (
    SELECT gigid, gigdate, actid, ontime, duration,
           row_number() OVER (PARTITION BY gigid ORDER BY ontime, duration, actid) AS position
    FROM act_gig JOIN ({_LIVE}) USING (gigid) WHERE actid IN (SELECT actid FROM act)),
moved AS (
    SELECT gigid, position, actid, ontime, duration,
           least(greatest(ontime, gigdate), gigdate + INTERVAL 20 MINUTE) AS new_ontime
    FROM slots WHERE position = 1
    UNION ALL
    SELECT s.gigid, s.position, s.actid, s.ontime, s.duration,
           least(greatest(s.ontime, m.new_ontime + to_minutes(m.duration)),
                 m.new_ontime + to_minutes(m.duration) + INTERVAL 20 MINUTE)
    FROM moved m JOIN slots s ON s.gigid = m.gigid AND s.position = m.position + 1)
SELECT gigid, position, actid, ontime, new_ontime,
       bool_and(duration <= 120 AND new_ontime::DATE = (new_ontime + to_minutes(duration))::DATE)
           OVER (PARTITION BY gigid)
FROM moved
"""

DOUBLE_BOOKINGS = f"""
WITH slots AS (SELECT *, ontime + to_minutes(duration) AS ends FROM act_gig JOIN ({_LIVE}) USING (gigid)),
busy AS (
    SELECT 'act' AS kind, actid AS id, gigid, ontime AS starts, ends FROM slots WHERE ontime < ends
    UNION
    SELECT 'venue', venueid, gigid, gigdate, max(ends) FROM slots GROUP BY ALL HAVING gigdate < max(ends))
SELECT kind, id, a.gigid, count(DISTINCT b.gigid)
FROM busy a JOIN busy b USING (kind, id)
WHERE a.gigid <> b.gigid AND a.starts < b.ends AND b.starts < a.ends GROUP BY ALL
"""
