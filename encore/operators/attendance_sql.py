"""Attendance stated as SQL (DuckDB): every midnight within a gig is a moment of its own."""

PEAK_AUDIENCE = """
WITH times AS (
  SELECT gigid, gigdate AS started, max(ontime + to_minutes(duration)) AS ended
  FROM (SELECT DISTINCT * FROM gig WHERE gigstatus <> 'Cancelled') JOIN act_gig USING (gigid)
  GROUP BY gigid, gigdate HAVING max(ontime + to_minutes(duration)) > gigdate),
present AS (
  SELECT started, ended, sold FROM times JOIN (SELECT gigid, count(DISTINCT ticketid) AS sold FROM ticket GROUP BY gigid) USING (gigid)),
changes AS (
  SELECT started AS moment, sold AS change FROM present
  UNION ALL SELECT ended, -sold FROM present
  UNION ALL SELECT unnest(generate_series(date_trunc('day', started), ended, INTERVAL 1 DAY)), 0 FROM present),
sums AS (SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS audience FROM changes GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, CAST(max(audience) AS BIGINT) AS audience, arg_min(moment, (-audience, moment)) AS peak_at
FROM sums WHERE audience > 0 GROUP BY CAST(moment AS DATE)
"""

TICKET_PRICE_QUANTILES = """
WITH ends AS (SELECT gigid, max(ontime) AS latest FROM act_gig GROUP BY gigid),
headlines AS (
  SELECT DISTINCT gigid, actname, year(ontime) AS year
  FROM act_gig JOIN ends USING (gigid) JOIN act USING (actid) JOIN gig USING (gigid)
  WHERE ontime = latest AND gigstatus <> 'Cancelled'),
sold AS (SELECT DISTINCT actname, year, ticketid, cost FROM headlines JOIN ticket USING (gigid))
SELECT actname, CAST(year AS INTEGER) AS year, count(*) AS tickets, quantile_disc(cost, 0.25) AS lower_quartile,
       quantile_disc(cost, 0.5) AS median, quantile_disc(cost, 0.75) AS upper_quartile
FROM sold GROUP BY actname, year
"""
