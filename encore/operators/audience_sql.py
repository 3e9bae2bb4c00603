"""The headline and audience reports as plain SQL (DuckDB dialect).

The tests compare the Spark plans with these statements.
"""

_LIVE = "(SELECT gigid FROM gig WHERE gigstatus IS NOT NULL AND gigstatus <> 'Cancelled')"

_HEADLINE = """m AS (SELECT gigid, max(ontime) AS t FROM act_gig GROUP BY gigid),
headline AS (
  SELECT DISTINCT ag.gigid, ag.actid, a.actname, CAST(year(m.t) AS INTEGER) AS year
  FROM act_gig ag JOIN m ON m.gigid = ag.gigid AND m.t = ag.ontime
  JOIN act a ON a.actid = ag.actid)"""

_SALES = f"""{_HEADLINE},
tt AS (SELECT gigid, count(DISTINCT ticketid) AS n FROM ticket GROUP BY gigid),
h AS (SELECT DISTINCT gigid, actname, year FROM headline WHERE gigid IN {_LIVE}),
ays AS (
  SELECT h.actname, h.year, sum(tt.n) AS year_ticket_sold
  FROM h JOIN tt ON tt.gigid = h.gigid WHERE h.gigid IN {_LIVE} GROUP BY h.actname, h.year)"""

_HOLDERS = f"""{_HEADLINE},
h AS (SELECT DISTINCT gigid, actname, year FROM headline WHERE gigid IN {_LIVE}),
tk AS (
  SELECT DISTINCT ticketid, gigid, customername, customeremail FROM ticket
  WHERE customername IS NOT NULL AND customeremail IS NOT NULL),
cay AS (
  SELECT h.actname, tk.customername, tk.customeremail, count(DISTINCT h.year) AS years,
         count(DISTINCT tk.ticketid) AS tickets
  FROM h JOIN tk ON tk.gigid = h.gigid
  GROUP BY h.actname, tk.customername, tk.customeremail)"""

GIG_HEADLINE = f"""
WITH {_HEADLINE}
SELECT gigid, actid, actname, year FROM headline
"""

GIG_TICKETS_SOLD = f"""
SELECT gigid, count(DISTINCT ticketid) AS ticket_sold FROM ticket
WHERE gigid IN {_LIVE} GROUP BY gigid
"""

ACT_YEAR_SALES = f"""
WITH {_SALES}
SELECT actname, year, year_ticket_sold FROM ays
"""

ACT_TOTAL_SALES = f"""
WITH {_SALES},
tot AS (SELECT actname, sum(year_ticket_sold) AS total FROM ays GROUP BY actname)
SELECT actname, total, row_number() OVER (ORDER BY total, actname) AS rank FROM tot
"""

HEADLINE_SALES = f"""
WITH {_SALES}
SELECT actname, CAST(year AS VARCHAR) AS year, year_ticket_sold FROM ays
UNION ALL
SELECT actname, 'Total', sum(year_ticket_sold) FROM ays GROUP BY actname
"""

HEADLINE_TICKETS = f"""
WITH {_HEADLINE},
tk AS (SELECT DISTINCT ticketid, gigid, customername, customeremail FROM ticket)
SELECT h.gigid, h.actid, h.actname, h.year, tk.ticketid, tk.customername, tk.customeremail
FROM headline h LEFT JOIN tk ON tk.gigid = h.gigid
WHERE h.gigid IN {_LIVE}
"""

HEADLINE_ACTS = f"""
WITH {_HEADLINE}
SELECT row_number() OVER (ORDER BY actname) AS rank, actname
FROM (SELECT DISTINCT actname FROM headline)
"""

ACT_HEADLINE_YEARS = f"""
WITH {_HEADLINE},
p AS (SELECT DISTINCT actname, year FROM headline WHERE gigid IN {_LIVE})
SELECT actname, year, count(*) OVER (PARTITION BY actname) AS years FROM p
"""

CUSTOMER_ACT_YEARS = f"""
WITH {_HOLDERS}
SELECT actname, customername, customeremail, years, tickets FROM cay
"""

REGULAR_CUSTOMERS = f"""
WITH {_HOLDERS},
ay AS (SELECT actname, count(DISTINCT year) AS n FROM h GROUP BY actname),
reg AS (
  SELECT c.actname, c.customername, c.customeremail, c.tickets
  FROM cay c JOIN ay ON ay.actname = c.actname WHERE c.years = ay.n)
SELECT * FROM reg
UNION ALL
SELECT actname, '[None]', NULL, 0 FROM ay WHERE actname NOT IN (SELECT actname FROM reg)
"""
