"""Subscriber credit-scoring analytics on Spark.

The package turns monthly call, top-up, revenue and loan extracts of a prepaid
mobile operator into one feature row per subscriber, applies eligibility rules,
profiles the tables, and trains, tunes and evaluates classifiers that score
subscribers for small airtime advances.

Layout:

* ``functions`` - column expressions (rounding, guarded ratios, rule flags,
  seeded key hashes).  Pure ``Column`` builders, evaluated inside Spark.
* ``operators`` - DataFrame-to-DataFrame transforms (widening, joins, fills,
  reports, profiles, metrics, models).
* ``sources`` - readers and writers (Parquet tables, CSV extracts, named CSV
  output).
* ``plans`` - the jobs: each composes sources and operators into one query
  over a folder of tables and returns a DataFrame.
"""

__version__ = "0.1.0"
