"""talonario: business reports over rental, consulting and library tables, built on Spark DataFrames.

Subpackages:

* ``functions``  column expressions: text layout, exact rounding, calendar ranges, labels.
* ``sources``    declared schemas, table readers and validated ingestion.
* ``operators``  reusable relational steps: range lookups, latest versions, sequence ids.
* ``sinks``      stored tables: versioned folders, appends through aliases, views, layouts.
* ``plans``      the reports and updates themselves, each a function of DataFrames.
* ``streaming``  the same reports kept current over streams of recorded rows.
"""

__version__ = "0.1.0"
