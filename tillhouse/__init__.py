"""Tillhouse: a near-real-time retail sales warehouse on PySpark.

Point-of-sale transactions are enriched with product and customer master data, validated and loaded
into a star schema for reporting. The ``llm`` package prepares text corpora for training. See the
README for an overview of all packages.
"""

__version__ = "0.1.0"
