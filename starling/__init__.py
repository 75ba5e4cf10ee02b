"""starling: star-rating prediction and item similarity as distributed Spark jobs.

The package turns tables of ratings, user and business profiles and short texts into
similar-business pairs, collaborative-filtering predictions, text and profile features
and boosted-tree models.  Every function maps DataFrames to DataFrames; only model-sized
state (a fitted tree ensemble, an SVD basis, a vocabulary) is ever held by the driver.

Layout:

* ``sources``   - explicit schemas, table readers, CSV writers and quarantine.
* ``functions`` - column expressions: clamps, two-digit years, keyed random numbers.
* ``operators`` - the reusable jobs: deduplication, ids, Pearson weights, CF, MinHash/LSH,
  text features, profile features, noise, boosting and evaluation.
* ``plans``     - whole jobs over a folder of tables, one function per report.
* ``streaming`` - incremental rating means with Structured Streaming.
"""

__version__ = "0.1.0"
