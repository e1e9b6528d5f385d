"""rackline: retail sales, stock and price analytics as Spark jobs.

The package turns a clothing shop's raw tables (catalog, customers, receipts,
receipt lines, inventory and a price feed) into ranking reports, stock and
price histories, data-quality findings and exports.  Every job is a function
from DataFrames (or a folder of Parquet tables) to a DataFrame, so Catalyst
plans it and the work spreads over the cluster.

Layout:

* ``sources``   typed scans of the shop tables and a parallel JDBC extract
* ``sinks``     appends, versioned publishes, CSV and JSON Lines exports
* ``functions`` column expressions: month cutoffs, money, labels, filters
* ``operators`` reusable DataFrame operators (dedupe, checked broadcast,
                skew-safe ordered scans, latest-per-key, top-k, stock and
                price logic, audits, sketches)
* ``plans``     the named jobs: reports, analytics, ingest, incremental runs
* ``streaming`` Structured Streaming versions of the stateful jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
