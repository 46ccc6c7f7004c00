"""pitwall: championship analytics on Spark.

Cleans and joins season-based racing tables (races, results, drivers,
constructors and the two standings tables), then computes season points of
the leading drivers, constructor wins, statistics by driver country,
round-by-round constructor ranks and per-race leaderboards, both as flat
DataFrames and as one nested JSON report for charting.

Every job is a Spark DataFrame plan: no data rows pass through the Python
driver.
"""

from pitwall.config import Params

__all__ = ["Params"]
