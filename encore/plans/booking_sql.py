"""Applying booking requests in call order, as plain SQL (DuckDB dialect).

The tests compare the Spark plan with this statement.
"""

BOOK_TICKETS = """
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS copy
                 FROM booking_request) WHERE copy = 1),
sold AS (SELECT gigid, count(DISTINCT ticketid) AS n FROM ticket GROUP BY gigid),
g AS (
  SELECT g.gigid, v.capacity, coalesce(s.n, 0) AS sold
  FROM gig g LEFT JOIN venue v ON v.venueid = g.venueid LEFT JOIN sold s ON s.gigid = g.gigid),
p AS (SELECT gigid, pricetype, min(cost) AS price FROM gig_ticket GROUP BY gigid, pricetype),
j AS (
  SELECT r.request_id, r.gigid, g.gigid IS NOT NULL AS known, p.price, g.capacity, g.sold,
         (r.customername IS NULL OR r.customeremail IS NULL OR length(r.customername) > 100
          OR length(r.customeremail) > 100) AS invalid
  FROM r LEFT JOIN g ON g.gigid = r.gigid
  LEFT JOIN p ON p.gigid = r.gigid AND p.pricetype = r.pricetype),
k AS (
  SELECT *, coalesce(sum(CASE WHEN known AND price IS NOT NULL AND NOT invalid THEN 1 ELSE 0 END)
                     OVER (PARTITION BY gigid ORDER BY request_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS valid_before
  FROM j),
o AS (
  SELECT request_id, price,
         CASE WHEN NOT known THEN 'GIG_NOT_FOUND'
              WHEN price IS NULL THEN 'PRICETYPE_NOT_FOUND'
              WHEN capacity IS NOT NULL AND sold + valid_before >= capacity THEN 'NO_AVAILABLE_SEAT'
              WHEN invalid THEN 'INVALID_VALUE'
              ELSE 'ACCEPTED' END AS outcome
  FROM k)
SELECT request_id, outcome, CASE WHEN outcome = 'ACCEPTED' THEN price END AS cost FROM o
"""
