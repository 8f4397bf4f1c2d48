"""Football results and sponsorship analytics on Apache Spark.

Workbooks and price lists are ingested into a document lake, then cleaned and merged into typed
tables that feed league standings, sponsorship reports, ratings and forecasts.
"""

__version__ = "0.1.0"
