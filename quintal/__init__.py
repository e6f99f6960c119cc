"""quintal: property-transfer analytics and price estimation on Apache Spark.

Monthly filings of a city's property-transfer tax are ingested, cleaned, flagged,
profiled and gated; market questions (median price by month or by slice) are
answered as aggregations; and regression models from Spark MLlib are selected by
time-based validation and used to score whole tables of sales or requests.

Every operator is a ``DataFrame -> DataFrame`` function or a ``pyspark.ml``
stage.  Nothing is collected to the driver except fitted statistics and metric
rows.
"""

from quintal.config import StudyConfig, DEFAULT_CONFIG

__all__ = ["StudyConfig", "DEFAULT_CONFIG"]
