"""Spark-native retail analytics for a chain of shops.

From the branch registry, the list of workbook files found in branch folders and the
decoded rows of their sales sheets, the package builds a conformed sales ledger,
gap-free weekly profit series with Holt-Winters forecasts, KPIs and chart lines per
branch and combined, and product segments from recency, frequency and monetary
value. Every step is a DataFrame transformation, so one job serves any number of
branches, categories or series.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
