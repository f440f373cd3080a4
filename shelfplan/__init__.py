"""shelfplan: retail planning jobs on Spark.

Cleans raw article, vendor, shop and billing extracts, keeps keyed tables up
to date with guarded merges, rolls sales up by day, week and month,
allocates targets and forecasts down to article and shop, classifies
articles A/B/C and computes safety stock, min, max and order quantities.

Every job is a function of Spark DataFrames; the ``plans`` modules hold the
jobs, ``operators`` the reusable relational building blocks, ``functions``
the column expressions, ``sources`` the readers and ``streaming`` the
Structured Streaming variants.
"""

__version__ = "0.1.0"
