"""Region-by-period environmental panels on Spark.

Gridded observations (climate, waves, rainfall, vegetation, air quality) are
reduced over time per grid cell, averaged over administrative or custom
regions with exact area weights, rolled up to daily, weekly or monthly
periods and joined with dengue case reports.  Every step is a DataFrame
transformation, so Catalyst plans it and the cluster scales it.
"""

__all__ = ["catalog"]
