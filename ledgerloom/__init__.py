"""ledgerloom: multi-tenant budget-versus-actual reporting on Apache Spark.

The package turns ledger tables into monthly profit-and-loss statements with
account rollups, subtotals, variances and the latest reviewer comment on each
line; keeps a versioned comment log and its warehouse replica in step, in batch
or with Structured Streaming; and applies tenant, user and entitlement rules as
joins.  Every operator is a plain ``DataFrame -> DataFrame`` function that
handles all tenants in one Spark job; input and output happen only at the
edges (``ledgerloom.sources``).

Sub-packages:

* ``functions``  - column expressions (month ranges, collation keys, text and
  money formatting, name derivations).
* ``operators``  - relational building blocks (ledger lines, comments,
  statements, tenants, users and access, replication, data quality).
* ``plans``      - end-to-end jobs composed from the operators, including one
  callable per named job with the signature ``(spark, data_dir)``.
* ``sources``    - schema-checked readers and partitioned writers.
* ``streaming``  - Structured Streaming versions of the comment sync, the
  latest-comment view and the last-login tracker.
"""

__version__ = "0.1.0"
