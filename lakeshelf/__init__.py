"""lakeshelf: retail lakehouse jobs on Apache Spark.

Raw retail feeds (till lines, digital customer events, monthly stock snapshots,
daily external signals and late store uploads) are landed as bronze tables,
cleaned into silver tables, aggregated into gold KPI tables and published as
data marts.  On top of the clean layers sit sales, customer, inventory and
signal analytics, data-quality reports, incremental and streaming loads,
approximate sketches and demand forecasts.

Every transform is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own operators; jobs that persist a layer write Parquet through
:class:`lakeshelf.sources.lake.Lake`.
"""

__version__ = "0.1.0"
