"""nestwise: childcare operations analytics on Apache Spark.

Tables of rooms, children, staff, schedules, the daily register, the staff
rota and a check-in event log go in as DataFrames; room assignments,
capacity verdicts, occupancy forecasts, staffing checks, changed snapshots
and live room status come out.  Every job is a lazy Spark plan built from
built-in DataFrame functions, so it runs unchanged from a laptop to a large
cluster.

Layout:
  sources    declared schemas, snapshot reading and versioned writing
  functions  column expressions shared by the jobs (date rules, labels,
             text matching, as-of counting, distributed row numbering)
  operators  DataFrame -> DataFrame jobs, grouped by business area
  streaming  the check-in event jobs, as batch folds and Structured Streaming
  plans      one function per report or job taking (spark, snapshot path)
"""

__version__ = "0.1.0"
