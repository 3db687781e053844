"""shopstream: e-commerce event analytics on Spark DataFrames and Structured Streaming.

The package turns raw shop feeds (clickstream, web-server logs, app-promotion
events, ad clicks, logins, order life-cycle events, payment receipts and
sub-order messages) into trending rankings, traffic counts, fraud caps, login
alerts, order outcomes, payment reconciliation and daily sales totals.

Layout:

* ``sources``   -- typed table readers, ingest/parse jobs, sinks, broker I/O
* ``functions`` -- column expressions (time, text, hashing, reports)
* ``operators`` -- DataFrame -> DataFrame building blocks (windows, ranking,
  sequence detection, joins)
* ``plans``     -- the named jobs: each reads the raw tables under a folder
  and returns its result DataFrame
* ``streaming`` -- the same jobs over tables read as streams, with
  watermarks, state and checkpoints
"""

__version__ = "0.1.0"
