"""Check-in label statistics: class sizes, label count, the largest class and a size histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.aggregates import histogram
from sparkwright.sources.tables import read_table


def class_sizes_of(checkins: DataFrame) -> DataFrame:
    return (checkins.where(F.col("place_id").isNotNull()).groupBy("place_id")
            .agg(F.count(F.lit(1)).alias("rows")))


def class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in rows per non-null place label."""
    return class_sizes_of(read_table(spark, data_dir, "checkins"))


CLASS_SIZES_SQL = """
select place_id, cast(count(*) as bigint) as rows from checkins where place_id is not null group by 1
"""


def largest_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels (null counting once when present) and the largest class size.

    One aggregation by label (null kept as a group), then a one-row global aggregate.
    """
    per_label = (read_table(spark, data_dir, "checkins").groupBy("place_id")
                 .agg(F.count(F.lit(1)).alias("rows")))
    return per_label.agg(F.count(F.lit(1)).alias("labels"),
                         F.max(F.when(F.col("place_id").isNotNull(), F.col("rows"))).alias("largest"))


LARGEST_CLASS_SQL = """
select cast(count(*) as bigint) as labels, cast(max(rows) filter (where place_id is not null) as bigint) as largest
from (select place_id, count(*) as rows from checkins group by place_id)
"""


def class_size_histogram(spark: SparkSession, data_dir: str, bins: int = 5, low: float = 0.0,
                         high: float = 10.0) -> DataFrame:
    """Equal-width histogram of class sizes with underflow and overflow buckets."""
    sizes = class_sizes(spark, data_dir)
    return histogram(sizes, "rows", bins, low, high, "classes")


CLASS_SIZE_HISTOGRAM_SQL = """
with sizes as (select count(*) as s from checkins where place_id is not null group by place_id),
b as (select case when s < 0 then 0 when s >= 10 then 6 else cast(floor(s / 2.0) as integer) + 1 end as bucket
      from sizes),
grid as (select cast(range as integer) as bucket from range(0, 7))
select g.bucket,
       case when g.bucket between 1 and 5 then (g.bucket - 1) * 2.0 when g.bucket = 6 then 10.0 end as lower,
       case when g.bucket between 1 and 5 then g.bucket * 2.0 when g.bucket = 0 then 0.0 end as upper,
       cast(count(b.bucket) as bigint) as classes
from grid g left join b on g.bucket = b.bucket group by g.bucket
"""
