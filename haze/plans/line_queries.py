"""Named queries over the ``reading_lines`` landing table of a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.operators.reshape import pivot_readings as pivot
from haze.plans.features import engineer_features
from haze.plans.sql import feature_ctes
from haze.plans.tables import output_path, table
from haze.sources.lines import line_rejects as rejects
from haze.sources.lines import parse_lines as parse
from haze.streaming.watermark import late_rows_by_file


def _parse_sql(extra: str = "") -> str:
    return rf"""
SELECT line_id, file_name, arrived_at,{extra}
  CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN timezone('UTC', try_strptime(f[1], '%Y-%m-%d %H:%M:%S')) END AS timestamp,
  f[2] AS region, f[3] AS metric,
  CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[4] AS DOUBLE) END AS value
FROM (SELECT *, string_split(line, ',') AS f FROM reading_lines)
"""


#: Raw lines split into typed fields (DuckDB).
PARSE_LINES_SQL = _parse_sql()

#: The same with the raw line.
PARSE_WHOLE_LINES_SQL = _parse_sql(" line,")

#: Batch pivot of all parsed lines.
PIVOT_READINGS_SQL = f"""
SELECT timestamp, region,
  max(CASE WHEN metric = 'PM2.5' THEN value END) AS PM2_5,
  max(CASE WHEN metric = 'temperature' THEN value END) AS temperature,
  max(CASE WHEN metric = 'humidity' THEN value END) AS humidity
FROM ({PARSE_LINES_SQL}) WHERE timestamp IS NOT NULL GROUP BY timestamp, region
"""

#: Lines that give no usable reading, with the first failing check.
LINE_REJECTS_SQL = f"""
SELECT line_id, file_name, line, reason FROM (
  SELECT line_id, file_name, line,
    CASE WHEN timestamp IS NULL THEN 'bad_timestamp'
         WHEN metric IS NULL OR metric NOT IN ('PM2.5', 'temperature', 'humidity') THEN 'unknown_metric'
         WHEN value IS NULL THEN 'bad_value' END AS reason
  FROM ({PARSE_WHOLE_LINES_SQL}))
WHERE reason IS NOT NULL
"""

#: Feature table of the batch pivot of all lines.
LINES_TO_FEATURES_SQL = feature_ctes(PIVOT_READINGS_SQL) + "SELECT * FROM features"

#: Late lines per landing file under the 10-minute watermark.
LATE_ROWS_DROPPED_SQL = f"""
WITH p AS ({PARSE_LINES_SQL}),
f AS (SELECT file_name, max(timestamp) AS mx FROM p GROUP BY file_name),
o AS (SELECT file_name, max(mx) OVER (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        - INTERVAL 10 MINUTE AS w FROM f),
wm AS (SELECT file_name, lag(w, 2) OVER (ORDER BY file_name) AS watermark FROM o)
SELECT p.file_name, count(*) AS late_rows, wm.watermark FROM p JOIN wm USING (file_name)
WHERE p.timestamp <= wm.watermark GROUP BY p.file_name, wm.watermark
"""


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing lines split into typed fields."""
    return parse(table(spark, data_dir, "reading_lines"))


def parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing line split into typed fields, malformed parts NULL."""
    return parsed_lines(spark, data_dir)


def line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that give no usable reading with their reason; also written as a quarantine table."""
    out = rejects(table(spark, data_dir, "reading_lines"))
    path = output_path(spark, "line-rejects")
    out.write.parquet(path)
    return spark.read.parquet(path)


def pivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landing lines pivoted to wide readings, without a watermark."""
    return pivot(parsed_lines(spark, data_dir).where(F.col("timestamp").isNotNull()))


def lines_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of the batch pivot of all landing lines."""
    return engineer_features(pivot_readings(spark, data_dir))


def late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file, the lines a 10-minute watermark drops, one file per micro-batch."""
    return late_rows_by_file(parsed_lines(spark, data_dir))
