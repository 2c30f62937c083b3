"""Weather-station climate reports on Spark.

Ingests a station catalog and dated temperature summaries, keeps each
station's last reading in input order (or every reading), joins them to
the usable catalog rows and reports the observation-weighted mean
temperature per state and calendar month.  Every step is a DataFrame
operator built from Spark's own functions.
"""

__version__ = "0.1.0"
