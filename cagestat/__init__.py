"""cagestat: combat-sports analytics on Apache Spark.

The package turns landed stats-site tables, judges' scorecards, historical
odds files, a polled odds feed and a polled broadcast card into typed tables,
links sources that share no key, follows live odds and bout state with
Structured Streaming, and builds fighter style features, clusters and
style-versus-style win rates.

Layout:

* ``sources``   -- table scans, landed pages and JSON log readers.
* ``functions`` -- ``Column`` expressions (text folding, fuzzy scores, dates,
  odds conversion, status parsing).
* ``operators`` -- ``DataFrame -> DataFrame`` jobs over the tables.
* ``plans``     -- style modelling (PCA, k-means, membership), nested
  documents and the ``(spark, tables_dir)`` entry points in ``plans.jobs``.
* ``streaming`` -- Structured Streaming jobs over the odds feed and the
  broadcast card.
"""

__version__ = "0.1.0"
