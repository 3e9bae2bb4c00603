"""The reports of :mod:`encore.operators.customers` as plain SQL (DuckDB dialect)."""

_SALES = "SELECT DISTINCT ON (ticketid) * FROM ticket"
_LIVE = "SELECT * FROM gig WHERE gigstatus IS NOT NULL AND gigstatus <> 'Cancelled'"

GIG_PROFIT_BY_VENUE = f"""
WITH slots AS (SELECT gigid, sum(coalesce(actfee, 0)) AS fees, year(max(ontime)) AS year FROM act_gig GROUP BY gigid),
sales AS (SELECT gigid, sum(cost) AS income FROM ({_SALES}) GROUP BY gigid),
venues AS (
    SELECT venueid, venuename, year, count(*) AS gigs, sum(coalesce(income, 0)) AS income, sum(fees) AS fees,
           sum(hirecost) AS hire
    FROM ({_LIVE}) JOIN slots USING (gigid) JOIN venue USING (venueid) LEFT JOIN sales USING (gigid) GROUP BY ALL)
SELECT *, income - fees - hire AS profit, rank() OVER (PARTITION BY year ORDER BY income - fees - hire DESC) FROM venues
"""

CUSTOMER_LOYALTY = f"""
WITH last AS (SELECT gigid, max(ontime) AS ontime FROM act_gig GROUP BY gigid),
seen AS (
    SELECT DISTINCT customername, customeremail, actname, year(ontime) AS year, gigid
    FROM ({_LIVE}) JOIN last USING (gigid) JOIN act_gig USING (gigid, ontime) JOIN act USING (actid) JOIN ticket USING (gigid)
    WHERE customername IS NOT NULL AND customeremail IS NOT NULL),
counts AS (
    SELECT customername, customeremail, actname, count(DISTINCT gigid) AS n
    FROM seen GROUP BY customername, customeremail, actname),
acts AS (
    SELECT *, row_number() OVER (PARTITION BY customername, customeremail ORDER BY n DESC, actname) AS place FROM counts)
SELECT customername, customeremail, count(DISTINCT seen.actname), count(DISTINCT year), count(DISTINCT gigid),
       any_value(acts.actname), any_value(n)
FROM seen JOIN acts USING (customername, customeremail) WHERE place = 1 GROUP BY customername, customeremail
"""

RECONCILE_TICKET_PRICES = f"""
WITH prices AS (SELECT gigid, pricetype, min(cost) AS lowest, list(cost) AS listed FROM gig_ticket GROUP BY ALL),
judged AS (
    SELECT ticketid, t.gigid, cost, lowest, CASE
        WHEN g.gigid IS NULL THEN 'GIG_NOT_FOUND'
        WHEN lowest IS NULL THEN 'PRICETYPE_NOT_FOUND'
        WHEN NOT list_contains(listed, cost) AND NOT (cost = 0 AND coalesce(gigstatus = 'Cancelled', false))
            THEN 'PRICE_DIFFERS' END AS fault
    FROM ({_SALES}) t LEFT JOIN gig g USING (gigid) LEFT JOIN prices p ON p.gigid = t.gigid AND p.pricetype = t.pricetype)
SELECT ticketid, gigid, fault, cost, CASE fault WHEN 'PRICE_DIFFERS' THEN lowest END FROM judged WHERE fault IS NOT NULL
"""

ASSIGN_SEATS = f"""
WITH numbered AS (SELECT ticketid, gigid, row_number() OVER (PARTITION BY gigid ORDER BY ticketid) AS n FROM ({_SALES}))
SELECT ticketid, t.gigid, CASE WHEN g.gigid IS NOT NULL AND (capacity IS NULL OR n <= capacity) THEN n END
FROM numbered t LEFT JOIN gig g USING (gigid) LEFT JOIN venue USING (venueid)
"""

_FOLDED = "translate(trim({0}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

CUSTOMER_REGISTRY = f"""
SELECT min(ticketid), arg_min(customername, ticketid), arg_min(customeremail, ticketid),
       count(DISTINCT (customername, customeremail)), count(*)
FROM ({_SALES}) WHERE customername IS NOT NULL AND customeremail IS NOT NULL
GROUP BY {_FOLDED.format('customername')}, {_FOLDED.format('customeremail')}
"""
