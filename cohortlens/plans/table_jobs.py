"""Inspection, profiling, validation and cleaning of the three delivered tables.

Jobs that write a table take the destination from :func:`cohortlens.sources.tables.table_root`
(the cluster's checkpoint folder) unless a path is given. Each run writes a new snapshot
that replaces the earlier version for every reader of
:func:`cohortlens.sources.read_table`, without deleting anything, and returns the written
rows read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import century_of
from cohortlens.functions.clean import CHAMBERS, clean_gender
from cohortlens.operators.graph import connected_components
from cohortlens.operators.matching import match_pairs
from cohortlens.operators.profiling import column_profile as profile_columns
from cohortlens.operators.profiling import duplicate_report
from cohortlens.operators.retention import retention
from cohortlens.operators.skew import join_summary
from cohortlens.plans.common import evictions, legislators, terms
from cohortlens.sources.tables import EVICTIONS_SCHEMA, LEGISLATORS_SCHEMA, TERMS_SCHEMA, read_table, table_root, write_table

ID = "id_bioguide"
# Ends after this date are placeholders rather than real term ends.
LATEST_PLAUSIBLE_END = dt.date(2100, 12, 31)
# Key column of each delivered table.
TABLE_KEYS = {"legislators": "id_bioguide", "legislators_terms": "term_id", "evictions": "docket_number"}


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "legislators": legislators(spark, tables_dir),
        "legislators_terms": terms(spark, tables_dir),
        "evictions": evictions(spark, tables_dir),
    }


def scan_legislators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legislators table in full, read with its declared schema."""
    return legislators(spark, tables_dir)


def scan_legislators_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terms table in full, read with its declared schema."""
    return terms(spark, tables_dir)


def scan_evictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The evictions extract in full, read with its declared schema."""
    return evictions(spark, tables_dir)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, non-null and distinct counts of every column of the three tables."""
    return profile_columns(_tables(spark, tables_dir))


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: rows, distinct rows, repeated key values and key values whose rows differ."""
    parts = [duplicate_report(df, name, TABLE_KEYS[name]) for name, df in _tables(spark, tables_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def referential_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids found in only one of the two tables, with their row count in that table."""
    in_terms = terms(spark, tables_dir).groupBy(ID).agg(F.count(F.lit(1)).alias("_t"))
    in_people = legislators(spark, tables_dir).groupBy(ID).agg(F.count(F.lit(1)).alias("_l"))
    both = in_terms.join(in_people, ID, "full_outer")
    return both.where(F.col("_t").isNull() | F.col("_l").isNull()).select(
        ID,
        F.when(F.col("_l").isNull(), "terms_only").otherwise("legislators_only").alias("side"),
        F.coalesce("_t", "_l").cast("long").alias("row_count"),
    )


def term_check_reasons(t: DataFrame, known_ids: DataFrame, delivered: DataFrame | None = None) -> DataFrame:
    """``t`` with ``reason``: the first failed check, in the order missing end, end before
    start, end after 2100-12-31, type not rep or sen, id not filed; NULL when all pass.
    ``delivered`` are the rows that ``t`` was made from, if any."""
    ids = known_ids.where(F.col(ID).isNotNull()).select(ID, F.lit(True).alias("_known")).distinct()
    joined = join_summary(t, ids, [ID], F.col("term_id"), counted=delivered)
    kind = F.lower(F.trim("term_type"))
    reason = (
        F.when(F.col("term_end").isNull(), "no_end")
        .when(F.col("term_end") < F.col("term_start"), "end_before_start")
        .when(F.col("term_end") > F.lit(LATEST_PLAUSIBLE_END), "end_too_late")
        .when(kind.isNull() | ~kind.isin(*CHAMBERS), "bad_type")
        .when(F.col("_known").isNull(), "unknown_id")
    )
    return joined.select(*t.columns, reason.alias("reason"))


def validate_terms(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split distinct term rows into a clean table (term_type trimmed and lower-cased) and
    a quarantine table with the failed check, both replaced on every run; returns
    ``(term_id, reason)`` for every distinct term row, read back from the two tables."""
    base = out_dir or table_root(spark, tables_dir, "legislators_terms", "validated_terms")
    delivered = terms(spark, tables_dir)
    checked = term_check_reasons(delivered.distinct(), legislators(spark, tables_dir), delivered)
    checked = checked.persist(StorageLevel.DISK_ONLY)  # checked once for both tables
    cols = [c for c in checked.columns if c != "reason"]
    clean = checked.where(F.col("reason").isNull()).select(
        *[F.lower(F.trim("term_type")).alias(c) if c == "term_type" else F.col(c) for c in cols]
    )
    bad = checked.where(F.col("reason").isNotNull())
    clean_out = write_table(clean, f"{base}/clean_terms")
    bad_out = write_table(bad, f"{base}/quarantine_terms")
    checked.unpersist()
    return clean_out.select("term_id", F.lit(None).cast("string").alias("reason")).unionByName(
        bad_out.select("term_id", "reason")
    )


def dedupe_legislators_terms(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the terms with exact repeated rows removed, replacing any earlier version."""
    path = out_path or table_root(spark, tables_dir, "legislators_terms", "deduplicated_terms")
    return write_table(terms(spark, tables_dir).distinct(), path)


def clean_legislators(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the legislator dimension: one row per id with full name, birthday and
    gender trimmed, upper-cased and restricted to M or F."""
    path = out_path or table_root(spark, tables_dir, "legislators", "clean_legislators")
    dim = legislators(spark, tables_dir).select(ID, "full_name", "birthday", clean_gender("gender").alias("gender")).distinct()
    return write_table(dim, path)


def legislator_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id_bioguide, component)``: each id with the smallest id of the records that share an
    id_govtrack or id_icpsr with it, transitively."""
    people = legislators(spark, tables_dir).select(ID, "id_govtrack", "id_icpsr").distinct()
    links = [
        people.where(F.col(c).isNotNull()).select(F.concat(F.lit(f"{c}:"), F.col(c).cast("string")).alias("_group"), ID)
        for c in ("id_govtrack", "id_icpsr")
    ]
    return connected_components(people.select(ID).distinct(), links[0].unionByName(links[1]), ID, "_group")


def legislator_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legislator records that share an id_bioguide, a non-null id_govtrack or a non-null
    id_icpsr, linked transitively. Each id gets the smallest id of its component and the
    component's number of distinct ids."""
    labels = legislator_persons(spark, tables_dir)
    size = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return labels.join(size, "component").select(ID, F.col("component").alias("person_id"), "component_size")


def retention_by_person(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Year-end retention per first century from raw deliveries: terms that fail a check go to
    a quarantine table (see :func:`validate_terms`), and a person filed under several ids
    counts once, from the earliest term under any of them."""
    base = out_dir or table_root(spark, tables_dir, "legislators_terms", "terms_of_persons")
    validate_terms(spark, tables_dir, base)
    persons = legislator_persons(spark, tables_dir).withColumnRenamed("component", "person_id")
    checked = read_table(spark, f"{base}/clean_terms")
    served = join_summary(checked, persons, [ID], F.col("term_id"), how="inner")
    century = {"first_century": century_of("first_term")}
    return retention(served, id_col="person_id", anchor_keys=century, by=["first_century"])


#: What is known of a person apart from ids, and what records must share to be compared.
PERSON_FIELDS = ("last_name", "first_name", "middle_name", "nickname", "suffix", "birthday", "gender")
PERSON_BLOCKS = (("last_name", "first_name"), ("last_name", "birthday"), ("first_name", "birthday"), ("last_name", "first_name", "middle_name"))


def match_legislators_without_ids(spark: SparkSession, tables_dir: str, least_probability: float = 0.5) -> DataFrame:
    """Pairs of legislator records that denote one person by their names, birthday and gender
    alone, for records that no other id links."""
    records = legislators(spark, tables_dir).dropDuplicates([ID])
    records = records.select(ID, *[F.lower(F.trim(F.col(c).cast("string"))).alias(c) for c in PERSON_FIELDS])
    return match_pairs(records, ID, PERSON_FIELDS, PERSON_BLOCKS).where(F.col("match_probability") >= least_probability)


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results, over views named like the tables.

SCAN_LEGISLATORS_SQL = "SELECT * FROM legislators"
SCAN_LEGISLATORS_TERMS_SQL = "SELECT * FROM legislators_terms"
SCAN_EVICTIONS_SQL = "SELECT * FROM evictions"
REFERENTIAL_INTEGRITY_REPORT_SQL = """
WITH t AS (SELECT id_bioguide, count(*) AS n FROM legislators_terms GROUP BY 1),
l AS (SELECT id_bioguide, count(*) AS n FROM legislators GROUP BY 1)
SELECT COALESCE(t.id_bioguide, l.id_bioguide) AS id_bioguide,
  CASE WHEN l.n IS NULL THEN 'terms_only' ELSE 'legislators_only' END AS side, COALESCE(t.n, l.n) AS row_count
FROM t FULL OUTER JOIN l ON t.id_bioguide = l.id_bioguide
WHERE t.n IS NULL OR l.n IS NULL
"""
VALIDATE_TERMS_SQL = """
SELECT t.term_id,
  CASE WHEN t.term_end IS NULL THEN 'no_end'
       WHEN t.term_end < t.term_start THEN 'end_before_start'
       WHEN t.term_end > DATE '2100-12-31' THEN 'end_too_late'
       WHEN lower(trim(t.term_type)) IS NULL OR lower(trim(t.term_type)) NOT IN ('rep', 'sen') THEN 'bad_type'
       WHEN t.id_bioguide NOT IN (SELECT id_bioguide FROM legislators) THEN 'unknown_id' END AS reason
FROM (SELECT DISTINCT * FROM legislators_terms) t
"""
DEDUPE_LEGISLATORS_TERMS_SQL = "SELECT DISTINCT * FROM legislators_terms"
CLEAN_LEGISLATORS_SQL = """
SELECT DISTINCT id_bioguide, full_name, birthday,
  CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) END AS gender
FROM legislators
"""
DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) WHERE {k} IS NOT NULL
     GROUP BY 1 HAVING count(*) > 1)) AS conflicting_keys"""
    for t, k in TABLE_KEYS.items()
)


def column_profile_sql(columns: dict[str, list[str]]) -> str:
    """DuckDB statement of :func:`column_profile` for tables with the given columns."""
    parts = []
    for t, cols in columns.items():
        for c in cols:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                f'count("{c}") AS non_null_count, count(DISTINCT "{c}") AS distinct_count FROM {t}'
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = column_profile_sql(
    {
        "legislators": [f.name for f in LEGISLATORS_SCHEMA.fields],
        "legislators_terms": [f.name for f in TERMS_SCHEMA.fields],
        "evictions": [f.name for f in EVICTIONS_SCHEMA.fields],
    }
)
