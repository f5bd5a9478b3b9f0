"""ledgerloom: payment-data ingest, data-quality and daily-retention jobs on Spark.

The package is a library of ``DataFrame -> DataFrame`` operators with I/O at the edges:

* ``functions``  column expressions (coercions, currency codes, retention ratio),
* ``operators``  contracts, lookups, routing, retention, version handling and reports,
* ``sources``    declared source schemas, readers and warehouse writers,
* ``plans``      the ingest, quality, retention and report jobs built from them,
* ``streaming``  the same loads and retention maintained from a stream.
"""

__version__ = "0.1.0"
