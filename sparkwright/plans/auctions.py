"""Online auction analytics over bid rows (one row per bid; counts are over bids, not auctions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.aggregates import histogram
from sparkwright.operators.ranking import rank_by_count
from sparkwright.sources.tables import read_table


def bid_counts(spark: SparkSession, data_dir: str, item_type: str = "game console",
               price_limit: float = 30.0) -> DataFrame:
    """All bids, distinct item types, bids on one item type, bids with final price under a limit.

    One scan and one global aggregate; the distinct count runs as a second aggregation
    level on (item_type) only.
    """
    bids = read_table(spark, data_dir, "bids")
    return bids.agg(
        F.count(F.lit(1)).alias("bids"),
        F.count_distinct("item_type").alias("item_types"),
        F.count_if(F.coalesce(F.col("item_type") == F.lit(item_type), F.lit(False))).alias("item_type_bids"),
        F.count_if(F.coalesce(F.col("final_price") < F.lit(price_limit), F.lit(False))).alias("bids_under_limit"))


BID_COUNTS_SQL = """
select cast(count(*) as bigint) as bids, cast(count(distinct item_type) as bigint) as item_types,
       cast(count(*) filter (where item_type = 'game console') as bigint) as item_type_bids,
       cast(count(*) filter (where final_price < 30) as bigint) as bids_under_limit
from bids
"""


def bids_per_bidder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bidder (null bidders as one group) ranked by bids descending, then bidder."""
    ranked = rank_by_count(read_table(spark, data_dir, "bids"), "bidder", "bids")
    return ranked.select("rank", "bidder", "bids")


BIDS_PER_BIDDER_SQL = """
select cast(row_number() over (order by count(*) desc, bidder asc nulls last) as integer) as rank,
       bidder, cast(count(*) as bigint) as bids
from bids group by bidder
"""


def item_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct item types."""
    return read_table(spark, data_dir, "bids").select("item_type").distinct()


ITEM_TYPES_SQL = "select distinct item_type from bids"


def bidder_item_types(spark: SparkSession, data_dir: str, text: str = "coinfox") -> DataFrame:
    """Item types bid on by bidders whose handle contains ``text`` (case-sensitive)."""
    bids = read_table(spark, data_dir, "bids")
    return bids.where(F.col("bidder").contains(text)).select("item_type").distinct()


BIDDER_ITEM_TYPES_SQL = "select distinct item_type from bids where contains(bidder, 'coinfox')"


def bids_per_distinct_bidder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item type: bid rows, distinct non-null bidders, and their ratio (null with no bidders)."""
    return (read_table(spark, data_dir, "bids").groupBy("item_type")
            .agg(F.count(F.lit(1)).alias("bids"), F.count_distinct("bidder").alias("bidders"))
            .withColumn("bids_per_bidder",
                        F.try_divide(F.col("bids").cast("double"), F.col("bidders").cast("double"))))


BIDS_PER_DISTINCT_BIDDER_SQL = """
select item_type, cast(count(*) as bigint) as bids, cast(count(distinct bidder) as bigint) as bidders,
       cast(count(*) as double) / nullif(count(distinct bidder), 0) as bids_per_bidder
from bids group by item_type
"""


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of final price per item type, over bid rows."""
    price = F.col("final_price")
    return (read_table(spark, data_dir, "bids").groupBy("item_type")
            .agg(F.count(price).alias("n"), F.avg(price).alias("mean"),
                 F.stddev_samp(price).alias("stddev"), F.min(price).alias("min_price"),
                 F.max(price).alias("max_price")))


PRICE_SUMMARY_SQL = """
select item_type, cast(count(final_price) as bigint) as n, avg(final_price) as mean,
       stddev_samp(final_price) as stddev, min(final_price) as min_price, max(final_price) as max_price
from bids group by item_type
"""


def auction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per auction: its values, bid rows, distinct bidders, highest bid and last bid time."""
    return (read_table(spark, data_dir, "bids").groupBy("auction_id")
            .agg(F.min("item_type").alias("item_type"), F.min("days_to_live").alias("days_to_live"),
                 F.min("open_bid").alias("open_bid"), F.min("final_price").alias("final_price"),
                 F.count(F.lit(1)).alias("bids"), F.count_distinct("bidder").alias("bidders"),
                 F.max("bid").alias("max_bid"), F.max("bid_time").alias("last_bid_time")))


AUCTION_SUMMARY_SQL = """
select auction_id, min(item_type) as item_type, min(days_to_live) as days_to_live,
       min(open_bid) as open_bid, min(final_price) as final_price, cast(count(*) as bigint) as bids,
       cast(count(distinct bidder) as bigint) as bidders, max(bid) as max_bid,
       max(bid_time) as last_bid_time
from bids group by auction_id
"""


def approx_bidders_per_item_type(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null bidders per item type from fixed-size HyperLogLog sketches.

    A sketch has 2^``lg_config_k`` buckets (about 0.8% error at 14) and is exact while a
    group holds few distinct values; sketches merge, so partial aggregation stays bounded.
    """
    sketch = F.hll_sketch_agg("bidder", lg_config_k)
    return (read_table(spark, data_dir, "bids").groupBy("item_type")
            .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("bidders")))


def bids_per_auction_histogram(spark: SparkSession, data_dir: str, bins: int = 10, low: float = 0.0,
                               high: float = 100.0) -> DataFrame:
    """Equal-width histogram of the number of bid rows per auction, with underflow and
    overflow buckets: shows how skewed auction sizes are before choosing a partitioning."""
    sizes = read_table(spark, data_dir, "bids").groupBy("auction_id").agg(F.count(F.lit(1)).alias("bids"))
    return histogram(sizes, "bids", bins, low, high, "auctions")


BIDS_PER_AUCTION_HISTOGRAM_SQL = """
with sizes as (select count(*) as s from bids group by auction_id),
b as (select case when s < 0 then 0 when s >= 100 then 11 else cast(floor(s / 10.0) as integer) + 1 end as bucket
      from sizes),
grid as (select cast(range as integer) as bucket from range(0, 12))
select g.bucket,
       case when g.bucket between 1 and 10 then (g.bucket - 1) * 10.0 when g.bucket = 11 then 100.0 end as lower,
       case when g.bucket between 1 and 10 then g.bucket * 10.0 when g.bucket = 0 then 0.0 end as upper,
       cast(count(b.bucket) as bigint) as auctions
from grid g left join b on g.bucket = b.bucket group by g.bucket
"""
