"""Profiling and reporting over the dated evictions extract.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. Court index numbers
are compared exactly as stored. A docket delivered more than once is resolved to its
latest delivery (greatest ``loaded_at``) where a job says so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.clean import upper_trim
from cohortlens.functions.dates import month_series
from cohortlens.operators.intervals import previous_row, running
from cohortlens.operators.profiling import (
    approx_distinct_count,
    distinct_count,
    group_count,
    latest_per_key,
    record_count,
    top_groups,
)
from cohortlens.operators.retention import normalize
from cohortlens.plans.common import evictions
from cohortlens.sources.tables import EVICTIONS_SCHEMA, table_root, write_table
from cohortlens.sources.versioned import commit_version, compact, read_additions

CASE = "court_index_number"
DOCKET = "docket_number"
# The five boroughs of the extract, as normalized names.
BOROUGHS = ("BROOKLYN", "BRONX", "QUEENS", "MANHATTAN", "STATEN ISLAND")
# Months covered by the extract dated 2024-11-20: January 2017 through November 2024.
EXTRACT_FIRST_MONTH = dt.date(2017, 1, 1)
EXTRACT_LAST_MONTH = dt.date(2024, 11, 1)


def latest_deliveries(df: DataFrame) -> DataFrame:
    """One row per docket: its latest delivery by ``loaded_at``."""
    return latest_per_key(df, DOCKET, "loaded_at")


def current_evictions(spark: SparkSession, root: str) -> DataFrame | None:
    """The evictions table under ``root``: the latest delivery of every docket, whatever the
    order in which deliveries were added."""
    rows = read_additions(spark, root, EVICTIONS_SCHEMA)
    return None if rows is None else latest_deliveries(rows)


def upsert_latest(updates: DataFrame, root: str) -> DataFrame:
    """Add ``updates`` to the evictions table under ``root`` and return the current table.

    Only the updates' own latest rows are written. Readers take the latest delivery of each
    docket, so an older delivery never replaces a newer one and applying the same rows again
    changes nothing. :func:`compact_evictions` keeps the number of additions small."""
    commit_version(latest_deliveries(updates), root)
    return current_evictions(updates.sparkSession, root)


def compact_evictions(spark: SparkSession, root: str) -> None:
    """Fold all additions to the evictions table under ``root`` into one folder."""
    compact(spark, root, latest_deliveries, EVICTIONS_SCHEMA)


def dedupe_evictions_latest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the extract into an evictions table holding the latest delivery per docket. Pass
    ``root`` to merge successive extracts into one table."""
    root = root or table_root(spark, tables_dir, "evictions", "current_evictions")
    return upsert_latest(evictions(spark, tables_dir), root)


def eviction_record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the extract, every repeat and re-delivery included."""
    return record_count(evictions(spark, tables_dir), "records")


def eviction_distinct_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null court index numbers."""
    return distinct_count(evictions(spark, tables_dir), CASE, "count_of_evictions")


def eviction_cases_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a court index number per borough as stored, repeats and units included."""
    return group_count(evictions(spark, tables_dir), {"borough": F.col("borough")}, CASE, "count_of_evictions")


def eviction_distinct_cases_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct court cases per cleaned (trimmed, upper-cased) borough."""
    return (
        evictions(spark, tables_dir)
        .groupBy(upper_trim("borough").alias("borough"))
        .agg(F.countDistinct(CASE).cast("long").alias("count_of_evictions"))
    )


def approx_distinct_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct court index numbers (1% standard error)."""
    return approx_distinct_count(evictions(spark, tables_dir), CASE, "approx_count_of_evictions")


def approx_distinct_cases_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct court cases per cleaned borough."""
    return (
        evictions(spark, tables_dir)
        .groupBy(upper_trim("borough").alias("borough"))
        .agg(F.approx_count_distinct(CASE, 0.01).cast("long").alias("approx_cases"))
    )


def evictions_by_borough_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dockets and distinct cases per cleaned borough and month of execution."""
    e = evictions(spark, tables_dir)
    return e.groupBy(upper_trim("borough").alias("borough"), F.trunc("executed_date", "month").alias("month")).agg(
        F.countDistinct(DOCKET).cast("long").alias("dockets"), F.countDistinct(CASE).cast("long").alias("cases")
    )


def evictions_top_marshals(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` marshals with the most distinct dockets (ties by last, then first name)."""
    e = evictions(spark, tables_dir)
    return top_groups(
        e,
        ["marshal_first_name", "marshal_last_name"],
        F.countDistinct(DOCKET).cast("long"),
        "dockets",
        k,
        tie_keys=[F.col("marshal_last_name").asc(), F.col("marshal_first_name").asc()],
        rank="top_rank",
    ).select("top_rank", "marshal_first_name", "marshal_last_name", "dockets")


def evictions_top_postcodes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` postcodes (as stored, without NULL and '0') with the most distinct
    residential dockets."""
    e = evictions(spark, tables_dir).where(
        (F.col("residential_commercial") == "Residential")
        & F.col("eviction_postcode").isNotNull()
        & (F.col("eviction_postcode") != "0")
    )
    return top_groups(
        e, ["eviction_postcode"], F.countDistinct(DOCKET).cast("long"), "dockets", k, rank="top_rank"
    ).select("top_rank", "eviction_postcode", "dockets")


def multi_unit_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Court cases covering at least two distinct dockets, with the dates they span."""
    e = evictions(spark, tables_dir).where(F.col(CASE).isNotNull())
    out = e.groupBy(CASE).agg(
        F.countDistinct(DOCKET).cast("long").alias("dockets"),
        F.min("executed_date").alias("first_executed"),
        F.max("executed_date").alias("last_executed"),
    )
    return out.where(F.col("dockets") >= 2)


def residential_share_by_borough_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of residential evictions among the latest delivery of each docket, per
    cleaned borough and year of execution."""
    kept = latest_deliveries(evictions(spark, tables_dir))
    out = kept.groupBy(upper_trim("borough").alias("borough"), F.year("executed_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("dockets"),
        F.count(F.when(F.col("residential_commercial") == "Residential", True)).cast("long").alias("residential"),
    )
    return out.withColumn("share", (F.col("residential") / F.col("dockets")).cast("double"))


def evictions_monthly_filled(
    spark: SparkSession,
    tables_dir: str,
    first_month: dt.date = EXTRACT_FIRST_MONTH,
    last_month: dt.date = EXTRACT_LAST_MONTH,
) -> DataFrame:
    """Dockets (latest delivery each) executed per borough and month on the complete grid
    of the five boroughs and every month from ``first_month`` to ``last_month``; months
    without evictions get 0. The grid is generated, not joined from pairs."""
    kept = latest_deliveries(evictions(spark, tables_dir))
    b = upper_trim("borough")
    counts = (
        kept.where(b.isin(*BOROUGHS))
        .groupBy(b.alias("borough"), F.trunc("executed_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    grid = month_series(spark, first_month, last_month).select(
        F.explode(F.array(*[F.lit(x) for x in BOROUGHS])).alias("borough"), "month"
    )
    return grid.join(counts, ["borough", "month"], "left").select(
        "borough", "month", F.coalesce("_n", F.lit(0)).cast("long").alias("dockets")
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned borough and year of execution: all rows, rows arriving more than 30
    and more than 365 days after execution, and the largest delay in whole days."""
    e = evictions(spark, tables_dir)
    executed_us = F.unix_date("executed_date").cast("long") * F.lit(86_400_000_000)
    lag = F.floor((F.unix_micros("loaded_at") - executed_us) / F.lit(86_400_000_000)).cast("int")
    rows = e.select(upper_trim("borough").alias("borough"), F.year("executed_date").cast("int").alias("year"), lag.alias("lag"))
    return rows.groupBy("borough", "year").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count(F.when(F.col("lag") > 30, True)).cast("long").alias("late_30"),
        F.count(F.when(F.col("lag") > 365, True)).cast("long").alias("late_365"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def repeat_evictions_by_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often buildings evict again: the share of buildings (borough and address) with a
    further court case N years after their first, per year of the first. A case counts once,
    in the year of its earliest execution, so the units of one case are no repeat."""
    building = [upper_trim("borough").alias("borough"), upper_trim("eviction_address").alias("address")]
    named = evictions(spark, tables_dir).where(F.col(CASE).isNotNull() & F.col("borough").isNotNull())
    cases = named.groupBy(*building, upper_trim(CASE).alias("case")).agg(F.year(F.min("executed_date")).alias("year"))
    years = cases.select("borough", "address", "year").distinct()
    first = F.min("year").over(Window.partitionBy("borough", "address")).cast("int")
    cells = (
        years.select(first.alias("first_year"), F.col("year"))
        .groupBy("first_year", (F.col("year") - F.col("first_year")).cast("int").alias("period"))
        .agg(F.count(F.lit(1)).alias("cohort_retained"))
    )
    return normalize(cells, ["first_year"])


def eviction_hotspots(spark: SparkSession, tables_dir: str, cells_per_degree: int = 200) -> DataFrame:
    """Where evictions cluster: the Getis-Ord Gi* score of every map cell with a docket (latest
    delivery each), from its own dockets and those of the cells around it.

    Every cell adds its dockets to the nine cells it touches, so neighbours meet in one
    aggregate instead of a join."""
    kept = latest_deliveries(evictions(spark, tables_dir))
    for c in ("latitude", "longitude"):
        kept = kept.where(F.abs(c) < float("inf"))
    at = [F.floor(F.col(c) * cells_per_degree).cast("int").alias(n) for n, c in (("cell_x", "longitude"), ("cell_y", "latitude"))]
    cells = kept.groupBy(*at).agg(F.count(F.lit(1)).alias("dockets"))
    overall = cells.agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.avg("dockets").alias("mean"), F.stddev_pop("dockets").alias("sd")).alias("_all")
    ).scalar()
    around = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    spread = cells.select("*", F.inline(around))
    own = F.when((F.col("x") == 0) & (F.col("y") == 0), F.col("dockets"))
    nearby = spread.groupBy((F.col("cell_x") + F.col("x")).alias("cell_x"), (F.col("cell_y") + F.col("y")).alias("cell_y")).agg(
        F.max(own).alias("dockets"), F.sum("dockets").alias("nearby_dockets"), F.count(F.lit(1)).alias("_k")
    )
    scored = nearby.where(F.col("dockets").isNotNull()).withColumn("_all", overall)
    n, k = F.col("_all.n"), F.col("_k")
    # A single cell has no spread to compare with.
    width = F.when(n > 1, F.col("_all.sd") * F.sqrt((n * k - k * k) / F.greatest(n - 1, F.lit(1))))
    z = F.when(width != 0, (F.col("nearby_dockets") - k * F.col("_all.mean")) / width)
    return scored.select("cell_x", "cell_y", "dockets", "nearby_dockets", z.alias("z_score"))


def delivery_history(df: DataFrame) -> DataFrame:
    """Every version of every docket with the time it was valid: consecutive deliveries with
    the same content are one version, and content that returns later is a new one."""
    content = [c for c in df.columns if c not in (DOCKET, "loaded_at")]
    packed = F.struct(*content).alias("_row")
    once = df.groupBy(DOCKET, "loaded_at").agg(F.max(packed).alias("_row")).withColumn("_day", F.unix_date(F.to_date("loaded_at")))
    seen = previous_row(once, [DOCKET], "_day", ["loaded_at"], ["_row"])
    changed = seen.where(~F.col("prev_exists") | ~F.col("_row").eqNullSafe(F.col("prev__row"))).drop("prev_exists", "prev__row")
    changed = running(changed, [DOCKET], "_day", [F.col("loaded_at")], F.lit(1), out="version")
    # The next version is the previous one in the reversed order.
    back = changed.withColumn("_day", -F.col("_day")).withColumn("_back", -F.unix_micros("loaded_at"))
    ended = previous_row(back, [DOCKET], "_day", ["_back"], ["loaded_at"])
    columns = [F.col(c) if c == DOCKET else F.col(f"_row.{c}").alias(c) for c in df.columns if c != "loaded_at"]
    return ended.select(
        *columns, F.col("version").cast("int"), F.col("loaded_at").alias("valid_from"), F.col("prev_loaded_at").alias("valid_to")
    )


def evictions_delivery_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the delivery history of every docket, from which the extract of any past date can
    be rebuilt, replacing the table's earlier version."""
    root = root or table_root(spark, tables_dir, "evictions", "delivery_history")
    return write_table(delivery_history(evictions(spark, tables_dir)), root)


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results, over views named like the tables.

# Ties on loaded_at go to the greatest remaining columns in table order, nulls lowest,
# which is how Spark orders the structs compared by ``latest_per_key``.
_TIE_ORDER = ", ".join(
    f"{f.name} DESC NULLS LAST" for f in EVICTIONS_SCHEMA.fields if f.name not in ("docket_number", "loaded_at")
)
_LATEST = (
    "(SELECT * FROM evictions QUALIFY row_number() OVER (PARTITION BY docket_number "
    f"ORDER BY loaded_at DESC, {_TIE_ORDER}) = 1)"
)

EVICTION_RECORD_COUNT_SQL = "SELECT count(*) AS records FROM evictions"
EVICTION_DISTINCT_CASES_SQL = "SELECT count(DISTINCT court_index_number) AS count_of_evictions FROM evictions"
EVICTION_CASES_BY_BOROUGH_SQL = (
    "SELECT borough, count(court_index_number) AS count_of_evictions FROM evictions GROUP BY borough"
)
EVICTION_DISTINCT_CASES_BY_BOROUGH_SQL = """
SELECT upper(trim(borough)) AS borough, count(DISTINCT court_index_number) AS count_of_evictions
FROM evictions GROUP BY 1
"""
EVICTIONS_BY_BOROUGH_MONTH_SQL = """
SELECT upper(trim(borough)) AS borough, CAST(date_trunc('month', executed_date) AS DATE) AS month,
  count(DISTINCT docket_number) AS dockets, count(DISTINCT court_index_number) AS cases
FROM evictions GROUP BY 1, 2
"""
EVICTIONS_TOP_MARSHALS_SQL = """
WITH g AS (
  SELECT marshal_first_name, marshal_last_name, count(DISTINCT docket_number) AS dockets
  FROM evictions GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY dockets DESC, marshal_last_name, marshal_first_name) AS INTEGER)
  AS top_rank, marshal_first_name, marshal_last_name, dockets
FROM g ORDER BY top_rank LIMIT 10
"""
EVICTIONS_TOP_POSTCODES_SQL = """
WITH g AS (
  SELECT eviction_postcode, count(DISTINCT docket_number) AS dockets FROM evictions
  WHERE residential_commercial = 'Residential' AND eviction_postcode IS NOT NULL AND eviction_postcode <> '0'
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY dockets DESC, eviction_postcode) AS INTEGER) AS top_rank,
  eviction_postcode, dockets
FROM g ORDER BY top_rank LIMIT 20
"""
MULTI_UNIT_CASES_SQL = """
SELECT court_index_number, count(DISTINCT docket_number) AS dockets,
  min(executed_date) AS first_executed, max(executed_date) AS last_executed
FROM evictions WHERE court_index_number IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT docket_number) >= 2
"""
RESIDENTIAL_SHARE_BY_BOROUGH_YEAR_SQL = f"""
SELECT upper(trim(borough)) AS borough, CAST(year(executed_date) AS INTEGER) AS year, count(*) AS dockets,
  count(*) FILTER (WHERE residential_commercial = 'Residential') AS residential,
  CAST(count(*) FILTER (WHERE residential_commercial = 'Residential') AS DOUBLE) / count(*) AS share
FROM {_LATEST} GROUP BY 1, 2
"""
EVICTIONS_MONTHLY_FILLED_SQL = f"""
WITH months AS (
  SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2017-01-01', DATE '2024-11-01', INTERVAL 1 MONTH) g(m)
),
boroughs AS (SELECT unnest(['BROOKLYN', 'BRONX', 'QUEENS', 'MANHATTAN', 'STATEN ISLAND']) AS borough),
counts AS (
  SELECT upper(trim(borough)) AS borough, CAST(date_trunc('month', executed_date) AS DATE) AS month, count(*) AS n
  FROM {_LATEST} GROUP BY 1, 2
)
SELECT b.borough, m.month, COALESCE(c.n, 0) AS dockets
FROM boroughs b, months m LEFT JOIN counts c ON c.borough = b.borough AND c.month = m.month
"""
LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
  SELECT upper(trim(borough)) AS borough, CAST(year(executed_date) AS INTEGER) AS year,
    CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(executed_date AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS lag
  FROM evictions
)
SELECT borough, year, count(*) AS row_count, count(*) FILTER (WHERE lag > 30) AS late_30,
  count(*) FILTER (WHERE lag > 365) AS late_365, max(lag) AS max_lag_days
FROM r GROUP BY 1, 2
"""
DEDUPE_EVICTIONS_LATEST_SQL = f"SELECT * FROM {_LATEST}"
STREAM_EVICTIONS_DAILY_SQL = """
SELECT upper(trim(borough)) AS borough, executed_date, count(DISTINCT docket_number) AS dockets
FROM evictions GROUP BY 1, 2
"""

REPEAT_EVICTIONS_BY_BUILDING_SQL = """
WITH cases AS (
  SELECT upper(trim(borough)) AS b, upper(trim(eviction_address)) AS a, year(min(executed_date)) AS y
  FROM evictions WHERE court_index_number IS NOT NULL AND borough IS NOT NULL
  GROUP BY 1, 2, upper(trim(court_index_number))),
firsts AS (SELECT b, a, min(y) AS first_year FROM cases GROUP BY 1, 2),
cells AS (
  SELECT first_year, y - first_year AS period, count(DISTINCT (b, a)) AS cohort_retained
  FROM cases JOIN firsts USING (b, a) GROUP BY 1, 2),
sizes AS (SELECT first_year, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT first_year, period, cohort_size, cohort_retained, cohort_retained / cohort_size AS pct_retained
FROM cells JOIN sizes USING (first_year)
"""
EVICTION_HOTSPOTS_SQL = f"""
WITH cells AS (
  SELECT CAST(floor(longitude * 200) AS INTEGER) AS x, CAST(floor(latitude * 200) AS INTEGER) AS y, count(*) AS dockets
  FROM {_LATEST} WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY 1, 2),
s AS (SELECT count(*) AS n, avg(dockets) AS m, stddev_pop(dockets) AS sd FROM cells),
near AS (
  SELECT c.x, c.y, c.dockets, sum(o.dockets) AS total, count(*) AS k
  FROM cells c JOIN cells o ON abs(c.x - o.x) <= 1 AND abs(c.y - o.y) <= 1 GROUP BY ALL)
SELECT x AS cell_x, y AS cell_y, dockets, CAST(total AS BIGINT) AS nearby_dockets,
  CASE WHEN n > 1 THEN (total - k * m) / nullif(sd * sqrt((n * k - k * k) / (n - 1)), 0) END AS z_score
FROM near, s
"""
_CONTENT = ", ".join(f.name for f in EVICTIONS_SCHEMA.fields if f.name not in ("docket_number", "loaded_at"))
EVICTIONS_DELIVERY_HISTORY_SQL = f"""
WITH once AS (
  SELECT *, row({_CONTENT}) AS content FROM evictions
  QUALIFY row_number() OVER (PARTITION BY docket_number, loaded_at ORDER BY {_TIE_ORDER}) = 1),
changed AS (
  SELECT * FROM once WINDOW w AS (PARTITION BY docket_number ORDER BY loaded_at)
  QUALIFY row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w)
SELECT {", ".join(f'changed.{f.name}' for f in EVICTIONS_SCHEMA.fields if f.name != "loaded_at")},
  row_number() OVER w AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY docket_number ORDER BY loaded_at)
"""
