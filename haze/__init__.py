"""haze: Spark-native processing of air-quality sensor time series.

The package turns raw sensor feeds (metric line streams, vendor semicolon
exports, partitioned gzip archives and streaming sink folders) into cleaned
wide readings, engineered features, pollution analyses, forest forecasts and
report tables.  Every step is a plain ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst plans the whole chain and the work runs
on the executors.

Sub-packages:

* ``haze.functions`` - column expressions (parsing, calendar parts, AQI class).
* ``haze.sources``   - readers and writers for the feeds and the sink folder.
* ``haze.operators`` - reshaping, cleaning, ordered windows, analyses, models.
* ``haze.plans``     - composed jobs and the named queries over a data folder.
* ``haze.streaming`` - the watermarked streaming ingestion.
"""

__version__ = "0.1.0"
