"""The finance reports as plain SQL (DuckDB dialect).

The tests compare the Spark plans with these statements.
"""

_TICKETS = """tt AS (
  SELECT gigid, count(*) AS n, sum(cost) AS income
  FROM (SELECT DISTINCT ticketid, gigid, cost FROM ticket) GROUP BY gigid)"""

_LIVE = "(SELECT gigid FROM gig WHERE gigstatus IS NOT NULL AND gigstatus <> 'Cancelled')"

GIG_ACT_FEES = """
SELECT gigid, sum(coalesce(actfee, 0)) AS total_act_fee FROM act_gig GROUP BY gigid
"""

GIG_VENUE_FEE = """
SELECT g.gigid, g.venueid, v.hirecost FROM gig g JOIN venue v ON v.venueid = g.venueid
"""

GIG_TICKET_INCOME = f"""
WITH {_TICKETS}
SELECT g.gigid, coalesce(t.income, 0) AS total_ticket_income
FROM gig g LEFT JOIN tt t ON t.gigid = g.gigid
"""

_BALANCE = f"""{_TICKETS},
fees AS (SELECT gigid, sum(coalesce(actfee, 0)) AS f FROM act_gig GROUP BY gigid),
bal AS (
  SELECT g.gigid, fees.f AS total_act_fee, v.hirecost, fees.f + v.hirecost AS total_cost,
         coalesce(t.income, 0) AS total_ticket_income,
         fees.f + v.hirecost - coalesce(t.income, 0) AS cost_to_reimburse
  FROM gig g JOIN fees ON fees.gigid = g.gigid JOIN venue v ON v.venueid = g.venueid
  LEFT JOIN tt t ON t.gigid = g.gigid)"""

GIG_BALANCE = f"""
WITH {_BALANCE}
SELECT * FROM bal
"""

TICKETS_TO_SELL = f"""
WITH {_BALANCE},
adult AS (SELECT DISTINCT gigid, cost AS adult_price FROM gig_ticket WHERE pricetype = 'A')
SELECT b.gigid, a.adult_price,
       CASE WHEN a.adult_price <> 0
            THEN CAST(ceil(CAST(b.cost_to_reimburse AS DOUBLE) / a.adult_price) AS BIGINT)
       END AS adult_ticket_to_sell
FROM bal b JOIN adult a ON a.gigid = b.gigid
"""

LIST_PRICES = """
SELECT gigid, pricetype, min(cost) AS list_price, count(DISTINCT cost) AS prices
FROM gig_ticket GROUP BY gigid, pricetype
"""

AVERAGE_TICKET_PRICE = f"""
SELECT coalesce(sum(cost), 0) AS total_income, count(*) AS tickets,
       CASE WHEN count(*) > 0 THEN sum(cost) / count(*) END AS average_price
FROM (SELECT DISTINCT ticketid, gigid, cost FROM ticket)
WHERE gigid IN {_LIVE}
"""

ACT_VENUE_COSTS = """
SELECT v.venueid, a.actid, v.venuename, a.actname, v.hirecost, a.standardfee,
       CAST(v.hirecost AS BIGINT) + a.standardfee AS total_cost, v.capacity
FROM venue v CROSS JOIN act a
"""

FEASIBLE_GIGS = f"""
WITH tot AS (
  SELECT CAST(sum(cost) AS HUGEINT) AS s, CAST(count(*) AS HUGEINT) AS n
  FROM (SELECT DISTINCT ticketid, gigid, cost FROM ticket) WHERE gigid IN {_LIVE})
SELECT v.venueid, a.actid, v.venuename, a.actname,
       CAST(ceil(CAST((CAST(v.hirecost AS HUGEINT) + a.standardfee) * tot.n AS DOUBLE)
                 / CAST(tot.s AS DOUBLE)) AS BIGINT) AS ticket_required
FROM venue v CROSS JOIN act a CROSS JOIN tot
WHERE tot.n > 0 AND tot.s > 0
  AND v.capacity * tot.s >= (CAST(v.hirecost AS HUGEINT) + a.standardfee) * tot.n
"""

VENUE_UTILISATION = f"""
WITH {_TICKETS},
g AS (
  SELECT g.gigid, g.venueid, v.venuename, v.capacity, CAST(year(g.gigdate) AS INTEGER) AS year,
         coalesce(t.n, 0) AS sold
  FROM gig g JOIN venue v ON v.venueid = g.venueid LEFT JOIN tt t ON t.gigid = g.gigid
  WHERE g.gigid IN {_LIVE})
SELECT venueid, venuename, year, count(*) AS gigs, sum(capacity) AS seats, sum(sold) AS tickets_sold,
       CASE WHEN sum(capacity) > 0 THEN sum(sold) / sum(capacity) END AS utilisation
FROM g GROUP BY venueid, venuename, year
"""

ACT_EARNINGS = f"""
SELECT a.actname, CAST(year(ag.ontime) AS INTEGER) AS year, count(*) AS slots,
       count(DISTINCT ag.gigid) AS gigs, sum(coalesce(ag.actfee, 0)) AS fees
FROM act_gig ag JOIN act a ON a.actid = ag.actid
WHERE ag.gigid IN {_LIVE}
GROUP BY a.actname, year(ag.ontime)
"""
