"""Series jobs: resampling the clean readings onto a time grid and deriving features.

Each `*_from_tables(spark, base_dir)` reads the landed tables under `base_dir`; the
`*_SQL` constants restate the result in DuckDB SQL.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.operators.features import add_trailing_features, feature_vector
from tankline.operators.resample import (
    ANCHOR_FIRST_DAY,
    ANCHOR_MONTH,
    DEFAULT_WIDTH,
    bucket_stats,
    complete_buckets,
    gap_stats,
    label_buckets,
    with_bucket,
)
from tankline.operators.sizing import join_checked
from tankline.plans import sqlparts
from tankline.plans.pipeline import clean_readings, ml_table, series_from_lines
from tankline.plans.storage import write_and_read
from tankline.sources.landed import read_landed, read_table
from tankline.spec import DEFAULT_SPEC

_SPEC = DEFAULT_SPEC
_MEANS = [*_SPEC.sensors]


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_landed(spark, base_dir)
    return clean_readings(t.readings, t.uploads)


def written_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """What resampling needs of the clean readings, as a written table: the raw lines are scanned once."""
    needed = _clean(spark, base_dir).select(_SPEC.time, _SPEC.key, *_SPEC.sensors, *_SPEC.labels)
    return write_and_read(spark, needed, "clean_series")


def labelled_buckets(clean: DataFrame, width: timedelta = DEFAULT_WIDTH, regular_rule: bool = False) -> DataFrame:
    """Every occupied bucket with means, reading count and labels as of its start."""
    stats = bucket_stats(with_bucket(clean, width), width)
    labelled = label_buckets(stats, width, regular_rule=regular_rule)
    return labelled.select(_SPEC.key, "bucket_start", *_MEANS, "readings", *_SPEC.labels)


def bucket_mean_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tank and 15-minute bucket: sensor means and the number of readings."""
    stats = bucket_stats(with_bucket(_clean(spark, base_dir)))
    return stats.select(_SPEC.key, "bucket_start", *_MEANS, "readings")


_NAN_FREE = ", ".join(f"CASE WHEN isnan(avg({s})) THEN NULL ELSE avg({s}) END AS {s}" for s in _MEANS)

BUCKET_MEAN_SQL = f"""WITH {sqlparts.CLEAN_CTES}
SELECT tank_id, time_bucket(INTERVAL 15 MINUTE, timestamp) AS bucket_start, {_NAN_FREE}, count(*) AS readings
FROM clean GROUP BY ALL"""


def label_asof_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per occupied bucket, the labels of the tank's latest reading at or before its start."""
    return labelled_buckets(_clean(spark, base_dir)).select(_SPEC.key, "bucket_start", *_SPEC.labels)


_ALIGNED_SQL = f"""WITH {sqlparts.series_ctes()}
SELECT tank_id, bucket_start, ph, temp_c, turb_ntu, ec, readings, water_status_label, algae_label FROM aligned"""

LABEL_ASOF_SQL = f"""WITH {sqlparts.series_ctes()}
SELECT tank_id, bucket_start, water_status_label, algae_label FROM aligned"""


def align_buckets_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucket means with their as-of labels; unlabelled buckets kept with null labels."""
    return labelled_buckets(_clean(spark, base_dir))


ALIGN_BUCKETS_SQL = _ALIGNED_SQL


def drop_incomplete_buckets_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aligned buckets whose means and labels are all present."""
    return complete_buckets(labelled_buckets(_clean(spark, base_dir)))


DROP_INCOMPLETE_BUCKETS_SQL = _ALIGNED_SQL + """
WHERE ph IS NOT NULL AND temp_c IS NOT NULL AND turb_ntu IS NOT NULL AND ec IS NOT NULL
  AND water_status_label IS NOT NULL AND algae_label IS NOT NULL"""


def resample_series_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled 15-minute series per tank, with the regular-series rule."""
    return series_from_lines(_clean(spark, base_dir))


RESAMPLE_SERIES_SQL = f"""WITH {sqlparts.series_ctes()}
SELECT * FROM series"""


def union_series_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resampled series with each tank's registry site attached.

    Tanks never influence each other, so resampling every site group on its own and
    appending the results is one resampling keyed by tank with the site carried
    along; the registry is joined to the (much smaller) series, not to the readings.
    """
    series = series_from_lines(_clean(spark, base_dir))
    sites = read_table(spark, base_dir, "tanks").select(_SPEC.key, "site").dropDuplicates([_SPEC.key])
    joined = join_checked(series, sites, _SPEC.key, "left")
    return joined.select("site", _SPEC.time, _SPEC.key, *_MEANS, *_SPEC.labels)


UNION_SERIES_SQL = f"""WITH {sqlparts.series_ctes()}
SELECT t.site, s.* FROM series s LEFT JOIN tanks t USING (tank_id)"""


def regular_series_tanks_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tank: reading count, smallest and largest gap, and whether it is regular."""
    gaps = gap_stats(_clean(spark, base_dir))
    regular = (F.col("readings") >= 3) & (F.col("min_gap_s") == 900.0) & (F.col("max_gap_s") == 900.0)
    return gaps.select(
        _SPEC.key, F.col("readings").cast("long"), "min_gap_s", "max_gap_s", F.coalesce(regular, F.lit(False)).alias("is_regular")
    )


REGULAR_SERIES_TANKS_SQL = f"""WITH {sqlparts.CLEAN_CTES},
gaps AS (
    SELECT tank_id, epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY tank_id ORDER BY timestamp) AS gap
    FROM clean
)
SELECT tank_id, count(*) AS readings, min(gap) / 1e6 AS min_gap_s, max(gap) / 1e6 AS max_gap_s,
       count(*) >= 3 AND coalesce(min(gap) = 900000000 AND max(gap) = 900000000, false) AS is_regular
FROM gaps GROUP BY tank_id"""


def resample_custom_width_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled 7-minute series, each tank's grid anchored at midnight of its first day.

    The grids' origins and the buckets both need the readings, so these are written once.
    """
    return series_from_lines(written_clean(spark, base_dir), timedelta(minutes=7), anchor=ANCHOR_FIRST_DAY)


RESAMPLE_CUSTOM_WIDTH_SQL = f"""WITH {sqlparts.CLEAN_CTES},
origin AS (SELECT tank_id, date_trunc('day', min(timestamp)) AS o FROM clean GROUP BY tank_id),
src AS (
    SELECT c.*, o.o + to_microseconds(((epoch_us(c.timestamp) - epoch_us(o.o)) // 420000000) * 420000000) AS b
    FROM clean c JOIN origin o USING (tank_id)
),
reg AS (
    SELECT tank_id, count(*) >= 3 AND min(gap) = INTERVAL 7 MINUTE AND max(gap) = INTERVAL 7 MINUTE AS is_regular
    FROM (SELECT tank_id, timestamp - lag(timestamp) OVER (PARTITION BY tank_id ORDER BY timestamp) AS gap FROM src)
    GROUP BY tank_id
),
means AS (
    SELECT tank_id, b, {_NAN_FREE} FROM src GROUP BY tank_id, b
),
aligned AS (
    SELECT m.*, c.water_status_label, c.algae_label
    FROM means m ASOF LEFT JOIN src c ON m.tank_id = c.tank_id AND m.b >= c.timestamp
)
SELECT a.b AS timestamp, a.tank_id, a.ph, a.temp_c, a.turb_ntu, a.ec, a.water_status_label, a.algae_label
FROM aligned a JOIN reg USING (tank_id)
WHERE NOT reg.is_regular AND a.water_status_label IS NOT NULL AND a.algae_label IS NOT NULL
  AND a.ph IS NOT NULL AND a.temp_c IS NOT NULL AND a.turb_ntu IS NOT NULL AND a.ec IS NOT NULL
UNION ALL
SELECT s.b, s.tank_id, s.ph, s.temp_c, s.turb_ntu, s.ec, s.water_status_label, s.algae_label
FROM src s JOIN reg USING (tank_id) WHERE reg.is_regular"""


def resample_calendar_month_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled calendar-month series: buckets start on the 1st, labels as of that instant."""
    return series_from_lines(_clean(spark, base_dir), anchor=ANCHOR_MONTH)


RESAMPLE_CALENDAR_MONTH_SQL = f"""WITH {sqlparts.CLEAN_CTES},
means AS (
    SELECT tank_id, date_trunc('month', timestamp) AS b, {_NAN_FREE} FROM clean GROUP BY ALL
)
SELECT m.b AS timestamp, m.tank_id, m.ph, m.temp_c, m.turb_ntu, m.ec, c.water_status_label, c.algae_label
FROM means m ASOF JOIN clean c ON m.tank_id = c.tank_id AND m.b >= c.timestamp
WHERE m.ph IS NOT NULL AND m.temp_c IS NOT NULL AND m.turb_ntu IS NOT NULL AND m.ec IS NOT NULL"""


def _featured(spark: SparkSession, base_dir: str) -> DataFrame:
    return add_trailing_features(series_from_lines(_clean(spark, base_dir)))


def _one_feature(suffix: str):
    cols = [f"{s}_{suffix}" for s in _SPEC.sensors]

    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return _featured(spark, base_dir).select(_SPEC.key, _SPEC.time, *cols)

    sql = f"""WITH {sqlparts.series_ctes()}
SELECT tank_id, timestamp, {', '.join(cols)} FROM featured"""
    return job, sql


def rolling_mean_2_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tank, each sensor's mean over this and the previous resampled row."""
    return _one_feature("rm2")[0](spark, base_dir)


def rolling_mean_4_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tank, each sensor's mean over this and the three previous resampled rows."""
    return _one_feature("rm4")[0](spark, base_dir)


def rolling_std_2_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tank, each sensor's sample standard deviation over this and the previous row."""
    return _one_feature("rs2")[0](spark, base_dir)


def lag_diff_2_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tank, each sensor minus its value two resampled rows earlier."""
    return _one_feature("d2")[0](spark, base_dir)


ROLLING_MEAN_2_SQL = _one_feature("rm2")[1]
ROLLING_MEAN_4_SQL = _one_feature("rm4")[1]
ROLLING_STD_2_SQL = _one_feature("rs2")[1]
LAG_DIFF_2_SQL = _one_feature("d2")[1]


def series_features_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resampled rows with all 16 trailing features, warm-up rows included."""
    return _featured(spark, base_dir).select(*sqlparts.ML_COLUMNS.split(", "))


SERIES_FEATURES_SQL = f"""WITH {sqlparts.series_ctes()}
SELECT {sqlparts.ML_COLUMNS} FROM featured"""


def drop_warmup_rows_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tank: resampled rows, warm-up rows removed and rows left for learning."""
    featured = _featured(spark, base_dir)
    complete = F.lit(True)
    for c in (*_SPEC.feature_columns, *_SPEC.labels):
        complete = complete & F.col(c).isNotNull()
    counts = featured.groupBy(_SPEC.key).agg(
        F.count(F.lit(1)).alias("resampled_rows"), F.count_if(complete).alias("ml_rows")
    )
    return counts.select(
        _SPEC.key,
        "resampled_rows",
        (F.col("resampled_rows") - F.col("ml_rows")).alias("warmup_rows"),
        "ml_rows",
    )


DROP_WARMUP_ROWS_SQL = f"""WITH {sqlparts.series_ctes()}
SELECT tank_id, count(*) AS resampled_rows, count(*) - count_if({sqlparts.FEATURE_NOT_NULL}) AS warmup_rows,
       count_if({sqlparts.FEATURE_NOT_NULL}) AS ml_rows
FROM featured GROUP BY tank_id"""


def ml_table_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ML table, written to the work folder and read back."""
    t = read_landed(spark, base_dir)
    return write_and_read(spark, ml_table(t.readings, t.uploads), "ml_table")


ML_TABLE_SQL = f"""WITH {sqlparts.series_ctes()}
SELECT {sqlparts.ML_COLUMNS} FROM ml"""


def ml_table_pure_asof_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ML table with as-of-start labels for every tank, regular or not."""
    t = read_landed(spark, base_dir)
    return ml_table(t.readings, t.uploads, regular_rule=False)


ML_TABLE_PURE_ASOF_SQL = f"""WITH {sqlparts.series_ctes(regular_rule=False)}
SELECT {sqlparts.ML_COLUMNS} FROM ml"""


def feature_matrix(ml: DataFrame) -> DataFrame:
    """Each ML row as its 20-value feature vector in model order, with both labels."""
    return ml.select(_SPEC.key, _SPEC.time, feature_vector(ml), *_SPEC.labels)


def feature_matrix_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_landed(spark, base_dir)
    return feature_matrix(ml_table(t.readings, t.uploads))


FEATURE_MATRIX_SQL = f"""WITH {sqlparts.series_ctes()}
SELECT tank_id, timestamp, [{', '.join(_SPEC.feature_columns)}] AS features, water_status_label, algae_label FROM ml"""
