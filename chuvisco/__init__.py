"""chuvisco: a Spark-native medallion pipeline for hourly weather per site.

Bronze holds every hourly row ever appended, silver types and labels it, and the
gold layer publishes daily and monthly tables with rainfall, drought status and
rolling indicators.  Every step is a DataFrame function, so Catalyst plans the
whole chain and the same code runs on a laptop or a large cluster.
"""

__all__ = ["schemas"]
