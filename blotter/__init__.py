"""blotter: validate, clean and analyse incident-complaint records on Spark.

The package is a set of ``DataFrame -> DataFrame`` building blocks:

* ``blotter.sources``   read the raw extract and side tables, write results;
* ``blotter.functions`` column expressions: per-cell rules, parsers, labels;
* ``blotter.operators`` table operators: cleaning, profiling, counting,
  ranking, reshaping and joins;
* ``blotter.plans``     the named reports, each a plan over the operators,
  plus ``(spark, data_dir)`` entry points;
* ``blotter.streaming`` the cleaning and counting jobs as Structured
  Streaming queries.

City-specific values (borough names, coordinate bounds, years, watchlist,
k of each ranking) live in ``blotter.profile`` so the operators stay generic.
"""

__all__ = ["schema", "profile"]
