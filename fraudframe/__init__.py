"""fraudframe: card-transaction fraud analytics on Spark.

The package cleans and joins the raw fraud tables, profiles them, derives and
ranks features, rebalances the rare fraud class and trains boosted-tree
classifiers. Everything is expressed as DataFrame transformations so Catalyst
plans the work and Spark spreads it over the cluster.

Layout:

* ``sources``   - declared table schemas, ingest normalization, CSV reading.
* ``functions`` - reusable column expressions (strict dates, digamma, seeded hashes).
* ``operators`` - DataFrame-to-DataFrame building blocks (cleaning, joins,
  profiling, ordered statistics, features, selection, sampling, models, metrics).
* ``plans``     - named jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming versions of the landing and preparation jobs.
"""

__all__ = ["session"]
