"""possum: retail point-of-sale analytics on Spark.

The package cleans raw point-of-sale feeds into typed base tables, folds them into nested
document collections, keeps derived tables current from change feeds (batch or streaming) and
answers business questions over the documents. Every job is a plain DataFrame transformation;
writers publish complete versions so that readers never see a half-written table.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
