"""Product-review analytics on Spark.

The library answers three questions about a table of product reviews and
the work around them:

* which products are reviewed most in each year, and which words their
  reviews use most (:mod:`revlens.operators.ranking`);
* which users write the most helpful reviews (:mod:`revlens.operators.appreciation`);
* which users share tastes, by the exact sets of products they both like
  (:mod:`revlens.operators.affinity`).

Around them sit loading and validating the raw feed, cleaning text,
profiling, resizing data sets, approximate and learned variants, and
streaming versions. Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions; :mod:`revlens.plans` binds them to tables
on disk.
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming"]
