"""Spark-native product-listing analytics and price modelling.

The package turns landed search responses into a raw listing zone, cleans and
types listings, derives discount and sales features, encodes the most listed
titles, fills missing measures, publishes SQL tables, compares ten MLlib price
regressors and scores JSON requests, tables and streams with a saved model.

Layout:

* ``sources``   readers and writers of zones, catalog tables and landed JSON
* ``functions`` column expressions (price metrics, sales parsing, casts, names)
* ``operators`` DataFrame-to-DataFrame building blocks (profiling, encoding, ...)
* ``plans``     the listing jobs that compose them, one function per report
* ``streaming`` Structured Streaming versions of ingest, transform and scoring
"""

__version__ = "0.1.0"
