"""Police incident analytics: categories, districts, dates, top-k reports and the address join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.joins import is_small, join_lookup
from sparkwright.operators.ranking import rank_by_count, top_k_by_count
from sparkwright.sources.sinks import write_json
from sparkwright.sources.catalog import sql
from sparkwright.sources.tables import read_table
from sparkwright.session import run_path


def incident_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct categories."""
    return read_table(spark, data_dir, "incidents").select("category").distinct()


INCIDENT_CATEGORIES_SQL = "select distinct category from incidents"


def incidents_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every district (null as one group) ranked by incident rows, then district."""
    return rank_by_count(read_table(spark, data_dir, "incidents"), "district", "incidents")


INCIDENTS_BY_DISTRICT_SQL = """
select cast(row_number() over (order by count(*) desc, district asc nulls last) as integer) as rank,
       district, cast(count(*) as bigint) as incidents
from incidents group by district
"""


def incidents_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows (non-null incident number) per calendar date of the MM/dd/yyyy text."""
    incidents = read_table(spark, data_dir, "incidents")
    day = F.try_to_date(F.col("incident_date"), "MM/dd/yyyy")
    return incidents.groupBy(day.alias("date")).agg(F.count("incident_num").alias("incidents"))


INCIDENTS_BY_DATE_SQL = """
select try_strptime(incident_date, '%m/%d/%Y')::date as date, cast(count(incident_num) as bigint) as incidents
from incidents group by 1
"""


def incidents_by_district_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows per (district, category)."""
    return (read_table(spark, data_dir, "incidents").groupBy("district", "category")
            .agg(F.count(F.lit(1)).alias("incidents")))


INCIDENTS_BY_DISTRICT_CATEGORY_SQL = """
select district, category, cast(count(*) as bigint) as incidents from incidents group by 1, 2
"""


def top_addresses(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` addresses with the most incident rows (exact address text)."""
    return top_k_by_count(read_table(spark, data_dir, "incidents"), "address", k, "incidents")


def top_categories(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` categories with the most incident rows."""
    return top_k_by_count(read_table(spark, data_dir, "incidents"), "category", k, "incidents")


def top_incident_numbers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` incident numbers (exact 64-bit) with the most report rows."""
    return top_k_by_count(read_table(spark, data_dir, "incidents"), "incident_num", k, "rows")


def top_resolutions_report(incidents: DataFrame, k: int = 10) -> DataFrame:
    return top_k_by_count(incidents, "resolution", k, "incidents")


def top_resolutions(spark: SparkSession, data_dir: str, k: int = 10,
                    json_path: str | None = None) -> DataFrame:
    """The ``k`` commonest resolutions, also written as JSON lines to ``json_path``.

    Without a path the report goes to a fresh folder under the shared work folder.
    The returned frame reads the written JSON back.
    """
    report = top_resolutions_report(read_table(spark, data_dir, "incidents"), k)
    path = json_path or run_path(spark, "top_resolutions")
    write_json(report, path)
    return spark.read.schema(report.schema).json(path)


def _top_sql(key: str, count_name: str, k: int) -> str:
    return f"""
select * from (
  select cast(row_number() over (order by count(*) desc, {key}) as integer) as rank, {key},
         cast(count(*) as bigint) as {count_name}
  from incidents group by {key}) where rank <= {k}
"""


TOP_ADDRESSES_SQL = _top_sql("address", "incidents", 5)
TOP_CATEGORIES_SQL = _top_sql("category", "incidents", 3)
TOP_INCIDENT_NUMBERS_SQL = _top_sql("incident_num", "rows", 5)
TOP_RESOLUTIONS_SQL = _top_sql("resolution", "incidents", 10)


INCIDENT_DISTRICTS_QUERY = """
SELECT {hint} i.pd_id, i.address, d.district, i.category
FROM {incidents} i JOIN {address_districts} d ON i.address = d.address
"""


def incident_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident with the district(s) its address maps to, joined in SQL over views.

    The address lookup is a reference table; it is broadcast when its size is known to be
    small, so the busiest address (a large share of incidents) never lands in one task.
    Beyond that size Spark's sort-merge join with adaptive skew splitting takes over. The
    views live for this statement only and hide no table of the catalog.
    """
    lookup = read_table(spark, data_dir, "address_districts")
    hint = "/*+ BROADCAST(d) */" if is_small(lookup) else ""
    query = INCIDENT_DISTRICTS_QUERY.replace("{hint}", hint)
    return sql(spark, query, incidents=read_table(spark, data_dir, "incidents"), address_districts=lookup)


INCIDENT_DISTRICTS_SQL = INCIDENT_DISTRICTS_QUERY.format(hint="", incidents="incidents", address_districts="address_districts")


def check_districts(incidents: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each incident's district held against those that the lookup gives for its address.

    Addresses match without regard to case and edge spaces. The status is 'unlisted' without a match;
    'confirmed' or 'conflict' where the incident names a district; else 'filled' when a single district
    matches, which is then taken over, or 'ambiguous'. An address lies in a few districts at most, so they
    fit one row, and every incident meets one row of the lookup.
    """
    address = F.lower(F.trim("address"))
    listed = lookup.groupBy(address.alias("_address")).agg(F.collect_set("district").alias("_districts"))
    joined = join_lookup(incidents.select("pd_id", F.col("district").alias("reported_district"), address.alias("_address")),
                         listed, "_address", "left")
    found = F.coalesce(F.array_size("_districts"), F.lit(0))
    reported = F.col("reported_district")
    status = (F.when(found == 0, "unlisted")
              .when(reported.isNotNull(), F.when(F.array_contains("_districts", reported), "confirmed").otherwise("conflict"))
              .when(found == 1, "filled").otherwise("ambiguous"))
    return joined.select(
        "pd_id", "reported_district", found.cast("bigint").alias("lookup_districts"),
        F.coalesce(reported, F.when(found == 1, F.get("_districts", F.lit(0)))).alias("district"), status.alias("status"))


def incident_district_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, fill in and mark the districts of all incidents."""
    return check_districts(read_table(spark, data_dir, "incidents"), read_table(spark, data_dir, "address_districts"))


INCIDENT_DISTRICT_CHECK_SQL = """
with listed as (
  select lower(trim(address)) as address, count(distinct district) as n, min(district) as one
  from address_districts group by 1
), pairs as (
  select distinct lower(trim(address)) as address, district from address_districts
)
select i.pd_id, i.district as reported_district, cast(coalesce(l.n, 0) as bigint) as lookup_districts,
       coalesce(i.district, case when l.n = 1 then l.one end) as district,
       case when l.n is null then 'unlisted' when p.district is not null then 'confirmed'
            when i.district is not null then 'conflict' when l.n = 1 then 'filled' else 'ambiguous' end as status
from incidents i left join listed l on lower(trim(i.address)) = l.address
  left join pairs p on lower(trim(i.address)) = p.address and i.district = p.district
"""
