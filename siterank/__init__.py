"""siterank: web-traffic ranking and audience analytics on Spark.

Raw gateway request rows and page-beacon log lines become typed hits with a
site, a visitor and optional client and location labels. Hits are split into
visits, scored per day and site, and ranked; audience breakdowns count
distinct visitors per label; stored daily ranks roll up into a period ranking.

Every step is a function from DataFrames to a DataFrame, written with Spark's
own expressions, joins, aggregations and windows. Only ``siterank.sources``
touches storage.
"""

__version__ = "0.1.0"
