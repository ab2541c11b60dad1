"""larder: preparing food-product features and assigning products to clusters on Spark.

Products are conformed to an ordered feature contract (``larder.spec``), scored against saved
nearest-centre models (``larder.sources.models``), published into an append-only assignment
history and reported on. Every step is a DataFrame function; the jobs in ``larder.plans`` and
``larder.streaming`` compose them over a folder of Parquet tables.
"""

from larder.spec import NUTRIENTS, Feature, FeatureSpec

__all__ = ["NUTRIENTS", "Feature", "FeatureSpec"]
