"""The schedule reports as plain SQL (DuckDB dialect), over views named after
the tables.  The tests compare each report with its statement.
"""

_TICKETS = """tt AS (
  SELECT gigid, count(*) AS n, sum(cost) AS income
  FROM (SELECT DISTINCT ticketid, gigid, cost FROM ticket) GROUP BY gigid)"""

_SEQUENCE = """seq0 AS (
  SELECT ag.gigid, ag.actid, ag.ontime, ag.duration, g.gigdate,
         ag.ontime + to_minutes(CAST(ag.duration AS BIGINT)) AS e,
         row_number() OVER (PARTITION BY ag.gigid ORDER BY ag.ontime, ag.duration, ag.actid) AS pos
  FROM act_gig ag JOIN gig g ON g.gigid = ag.gigid
  WHERE ag.actid IN (SELECT actid FROM act)),
seq AS (
  SELECT gigid, CAST(pos AS INTEGER) AS position, actid, ontime, duration, e,
         CASE WHEN pos = 1 THEN gigdate ELSE lag(e) OVER (PARTITION BY gigid ORDER BY pos) END
           AS previous,
         lead(ontime) OVER (PARTITION BY gigid ORDER BY pos) AS next
  FROM seq0)"""

_FLAGS = f"""{_TICKETS},
{_SEQUENCE},
occ AS (
  SELECT g.gigid, coalesce(t.n, 0) > v.capacity AS over
  FROM gig g JOIN venue v ON v.venueid = g.venueid LEFT JOIN tt t ON t.gigid = g.gigid),
flags AS (
  SELECT s.gigid, s.position,
         s.ontime < s.previous AS time_conflict,
         s.ontime > s.previous + INTERVAL 20 MINUTE AS gap_too_long,
         s.duration > 120 AS act_overtime,
         CAST(s.ontime AS DATE) <> CAST(s.e AS DATE) AS date_crossed,
         coalesce(o.over, false) AS venue_overload
  FROM seq s LEFT JOIN occ o ON o.gigid = s.gigid),
numbered AS (
  SELECT *, CASE WHEN time_conflict THEN 1 WHEN gap_too_long THEN 2 WHEN act_overtime THEN 3
                 WHEN date_crossed THEN 4 WHEN venue_overload THEN 5 END AS rule_no
  FROM flags),
firsts AS (
  SELECT gigid, arg_min(rule_no, position) FILTER (WHERE rule_no IS NOT NULL) AS rule_no
  FROM numbered GROUP BY gigid),
named AS (
  SELECT gigid, ['TIME_CONFLICT', 'GAP_TOO_LONG', 'ACT_OVERTIME', 'DATE_CROSSED',
                 'VENUE_OVERLOAD'][rule_no] AS rule
  FROM firsts)"""

GIG_TIMETABLE = """
SELECT ag.gigid, ag.actid, a.actname, ag.ontime,
       ag.ontime + to_minutes(CAST(ag.duration AS BIGINT)) AS offtime, ag.duration
FROM act_gig ag JOIN act a ON a.actid = ag.actid
"""

SLOT_SEQUENCE = f"""
WITH {_SEQUENCE}
SELECT gigid, position, actid, ontime, duration, previous, next FROM seq
"""

SLOT_RULE_FLAGS = f"""
WITH {_FLAGS}
SELECT gigid, position, time_conflict, gap_too_long, act_overtime, date_crossed, venue_overload
FROM flags
"""

GIG_FIRST_VIOLATION = f"""
WITH {_FLAGS}
SELECT gigid, rule IS NOT NULL AS violates, rule FROM named
"""

AUDIT_GIGS = f"""
WITH {_FLAGS}
SELECT gigid, rule FROM named
WHERE rule IS NOT NULL
  AND gigid IN (SELECT gigid FROM gig WHERE gigstatus IS NOT NULL AND gigstatus <> 'Cancelled')
"""

GIG_LINEUP = """
SELECT ag.gigid,
       CAST(row_number() OVER (PARTITION BY ag.gigid ORDER BY ag.ontime, ag.duration, ag.actid)
            AS INTEGER) AS position,
       a.actname, strftime(ag.ontime, '%H:%M:%S') AS ontime,
       strftime(ag.ontime + to_minutes(CAST(ag.duration AS BIGINT)), '%H:%M:%S') AS offtime
FROM act_gig ag JOIN act a ON a.actid = ag.actid
"""

GIG_OCCUPANCY = f"""
WITH {_TICKETS}
SELECT g.gigid, v.capacity, coalesce(t.n, 0) AS tickets_sold,
       v.capacity - coalesce(t.n, 0) AS free_seats
FROM gig g LEFT JOIN venue v ON v.venueid = g.venueid LEFT JOIN tt t ON t.gigid = g.gigid
"""
