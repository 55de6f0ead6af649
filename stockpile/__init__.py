"""Stock analytics on Spark.

Composable DataFrame functions that prepare daily stock prices, summarise
them per stock and year, and answer three questions: each stock's yearly
statistics, each industry's yearly change with its leaders, and the groups
of stocks that followed the same trend over consecutive years.
"""

__all__ = ["schemas"]
