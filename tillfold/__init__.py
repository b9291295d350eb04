"""Sales analytics for restaurant chains on Apache Spark.

Transforms raw point-of-sale (till) exports and manually maintained files into weekly reports,
menu recommendations, social posts and their underlying tables. ``tillfold.plans`` provides the
pipeline entry points, which are built from the DataFrame transformations in ``tillfold.operators``.
"""

__version__ = "0.1.0"
