"""Declared schemas of the three raw tables, strict readers, views and table writers.

Every job reads its inputs through :func:`load`, which reads a Parquet table with its
declared schema and fails when the file disagrees, so that a drifted feed is caught at
the scan instead of silently producing nulls further down.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEGISLATORS_SCHEMA = T.StructType(
    [
        T.StructField("id_bioguide", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("middle_name", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("suffix", T.StringType()),
        T.StructField("birthday", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("id_govtrack", T.LongType()),
        T.StructField("id_icpsr", T.LongType()),
        T.StructField("id_wikidata", T.StringType()),
        T.StructField("id_fec", T.ArrayType(T.StringType())),
    ]
)

TERMS_SCHEMA = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("id_bioguide", T.StringType()),
        T.StructField("term_number", T.IntegerType()),
        T.StructField("term_type", T.StringType()),
        T.StructField("term_start", T.DateType()),
        T.StructField("term_end", T.DateType()),
        T.StructField("state", T.StringType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("senate_class", T.IntegerType()),
        T.StructField("party", T.StringType()),
        T.StructField("how", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("state_rank", T.StringType()),
    ]
)

EVICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("court_index_number", T.StringType()),
        T.StructField("docket_number", T.LongType()),
        T.StructField("eviction_address", T.StringType()),
        T.StructField("eviction_apartment_number", T.StringType()),
        T.StructField("executed_date", T.DateType()),
        T.StructField("marshal_first_name", T.StringType()),
        T.StructField("marshal_last_name", T.StringType()),
        T.StructField("residential_commercial", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("eviction_postcode", T.StringType()),
        T.StructField("ejectment", T.StringType()),
        T.StructField("eviction_possession", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("community_board", T.IntegerType()),
        T.StructField("council_district", T.IntegerType()),
        T.StructField("bbl", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "legislators": LEGISLATORS_SCHEMA,
    "legislators_terms": TERMS_SCHEMA,
    "evictions": EVICTIONS_SCHEMA,
}


def _shape(dtype: T.DataType) -> str:
    # Nullability is not part of the contract of a delivered file; names and types are.
    return dtype.simpleString()


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` and fail if the file's own schema differs.

    The check compares column names, order and types against the file footer before any
    row is read, so it costs one metadata lookup and no scan.
    """
    found = spark.read.parquet(path).schema
    want = [(f.name, _shape(f.dataType)) for f in schema.fields]
    got = [(f.name, _shape(f.dataType)) for f in found.fields]
    if want != got:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise ValueError(
            f"schema mismatch reading {path}: expected {want}, found {got}; "
            f"missing or changed {missing}, unexpected {extra}"
        )
    return spark.read.schema(schema).parquet(path)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<tables_dir>/<name>.parquet``).

    The three raw tables are read with their declared schema; any other table is read as
    stored.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if name in SCHEMAS:
        return read_declared(spark, path, SCHEMAS[name])
    return spark.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view ``name`` that later queries read, and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _storage(spark: SparkSession) -> str:
    """The shared folder for everything this library writes: ``spark.checkpoint.dir``, or the
    SQL warehouse where that is unset. On a cluster a warehouse on the driver's own disk is
    refused, because executors would write to disks of their own."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    base = (named or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    local = spark.sparkContext.master.split("[")[0] == "local"
    if not named and not local and (base.startswith("file:") or "://" not in base):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return base


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder on shared storage, the same in every session with the same settings."""
    return "/".join([_storage(spark), "cohortlens", *parts])


def table_root(spark: SparkSession, tables_dir: str, source: str, name: str, growing: bool = False) -> str:
    """Where the table ``name`` derived from the extract ``source`` is kept unless the caller
    says otherwise: the same place in every session, and another one for another extract
    (another path, size or time of change), so that extracts never mix. With ``growing`` an
    extract stored as a folder is the same one when files are added to it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{source}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.getFileStatus(path)
    state = "" if growing and found.isDirectory() else f" {fs.getContentSummary(path).getLength()} {found.getModificationTime()}"
    extract = f"{found.getPath()}{state}"
    return shared_dir(spark, "tables", hashlib.sha256(extract.encode()).hexdigest()[:20], name)


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as a stream of its own files, whether it is stored as a
    single file or as a folder that receives more."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop).isDirectory()
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path) if folder else reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; when the cluster names none, a folder under the
    SQL warehouse directory is set as the checkpoint folder and returned."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark, "checkpoints"))
    return sc.getCheckpointDir()


def write_table(df: DataFrame, root: str, name: str | None = None) -> DataFrame:
    """Write ``df`` as the newest snapshot of the table at ``root`` and return the written
    rows read back, optionally published as view ``name``.

    The table is replaced for every reader of :func:`read_table` without deleting or
    overwriting anything: each write is a new snapshot folder (see
    :mod:`cohortlens.sources.versioned`), so a failed write never damages the previous
    version."""
    from cohortlens.sources.versioned import commit_version

    out = commit_version(df, root)
    if name:
        out = publish_view(out, name)
    return out


def read_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of a table written by :func:`write_table`, or None."""
    from cohortlens.sources.versioned import read_latest

    return read_latest(spark, root)
