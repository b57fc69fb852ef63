"""clickpath: clickstream session analytics on Spark.

The package cleans nested tracker events and landed JSON Lines feeds, splits each
customer's events into sessions by an inactivity timeout, and reports how many
visits customers make before their first purchase and how long those visits
last.  Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark's own functions, so Catalyst plans and distributes all of the work.

Layout:

* ``sources``   -- readers for the tracker tables, the JSON Lines landing and
  the stored tables, and the sinks that write them.
* ``functions`` -- column expressions: exact time arithmetic, histogram bins,
  exact and approximate medians.
* ``operators`` -- cleaning, sessionizing, gaps, purchases, data-quality views.
* ``plans``     -- composed jobs: order metrics, the timeout study, ingest.
* ``streaming`` -- Structured Streaming versions of ingest and sessions.
"""

from clickpath.config import (
    DEFAULT_TIMEOUT_MINUTES,
    PURCHASE_EVENT,
)

__all__ = ["DEFAULT_TIMEOUT_MINUTES", "PURCHASE_EVENT"]
