"""Live-music booking analytics on Apache Spark.

The package reads the booking tables (venues, acts, gigs, slots, price lists
and tickets) and the request tables (gig proposals, bookings and act
cancellations), and answers scheduling, finance and audience questions with
DataFrame plans.  Changes are applied as whole request tables and produce new
tables plus one outcome row per request; nothing is modified in place.

Sub-packages:

* ``sources``   -- typed reads and writes of the tables, JDBC and CSV export
* ``functions`` -- column expressions and distributed ranking helpers
* ``operators`` -- reports over one dataset (schedule, finance, audience, checks)
* ``plans``     -- multi-step jobs: applying requests, replay, ingest, nightly run
* ``streaming`` -- the same changes driven by Structured Streaming
"""

from encore.sources.tables import Dataset, load_dataset

__all__ = ["Dataset", "load_dataset"]
