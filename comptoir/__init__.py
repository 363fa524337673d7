"""comptoir: commerce analytics on Spark.

Builds a star-schema warehouse from a shop's product catalogue, customer
register and order landing log, keeps it topped up insert-only, scores
customers by recency, frequency and monetary value, groups them into
spend-ranked segments with k-means, and audits whole tables against
declared row contracts. Every job is a DataFrame-to-DataFrame function
that Spark plans and runs; nothing is collected to the driver except a
handful of statistics and centroids.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
