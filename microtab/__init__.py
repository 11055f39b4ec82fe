"""microtab: coded survey microdata analysis on Spark.

The package links housing-unit, unit-frame and person tables, removes
invalid-answer codes, decodes categories and computes grouped means,
demographic shares, spreads, fits, profiles and map tables, all as lazy
DataFrame plans that Spark distributes.

Layout:

- ``functions``: column expressions (codebooks, sentinel predicates,
  number formatting, colour interpolation).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (linking,
  cleaning, weighted aggregation, distributions, descriptive tables).
- ``sources``: readers and writers (Parquet tables, raw survey lines,
  GeoJSON features, JSON Lines profiles).
- ``plans``: the named jobs, each a function of ``(spark, folder)``.
- ``streaming``: incremental ingestion of survey files as they land.
"""

__version__ = "0.1.0"
