"""driftlog: Spark jobs for ad-serving, web-access, cluster-log, change-capture
and construction-site data.

Layout:

* ``functions``  - column expressions (IP numbers, time parsing, text cleanup, rates)
* ``operators``  - DataFrame-to-DataFrame building blocks (range join, skew-safe
  replication, change folding, wide-column cells, upserts, top-N ...)
* ``sources``    - readers and writers (tables, delimited text, snapshots, JDBC)
* ``plans``      - batch jobs: each takes a SparkSession and a folder of input
  tables and returns the job's result DataFrame
* ``streaming``  - Structured Streaming jobs over the same tables
"""

__version__ = "0.1.0"
