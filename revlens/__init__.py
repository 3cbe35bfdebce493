"""revlens: product-review analytics and sentiment classification on Spark.

The package is organised by what a data team touches:

* ``sources``   - reading review exports (Parquet or CSV) and writing CSV.
* ``functions`` - Column expressions: missing-value rules, rating parsing,
  tokenizers, seeded hashes.
* ``operators`` - DataFrame-to-DataFrame steps that chain with
  ``DataFrame.transform``: cleaning, profiling, sampling, text statistics,
  TF-IDF features, classifiers and evaluation metrics.
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``
  that reads the review tables and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
