"""A small hand-made set of the three tables, each row chosen to probe one rule.

All names, ids and dates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import Row

from cohortlens.sources.tables import EVICTIONS_SCHEMA, LEGISLATORS_SCHEMA, TERMS_SCHEMA

D = dt.date

# term_id, id, type, start, end, state
TERMS = [
    (1, "e1", "rep", D(1999, 1, 6), D(2001, 1, 3), "NY"),
    (2, "e1", "sen", D(2001, 1, 3), D(2003, 1, 3), "CA"),
    (3, "e2", "rep", D(1999, 12, 31), D(2000, 12, 31), "NY"),
    (4, "e3", "rep", D(2000, 1, 1), D(2000, 6, 30), "TX"),
    (5, "e3", "rep", D(2003, 3, 1), D(2003, 9, 30), "TX"),
    (6, "e4", "SEN", D(2001, 1, 1), D(2002, 1, 3), "CA"),
    (7, "e4", "rep", D(2001, 1, 1), D(2002, 1, 3), "NY"),
    (8, "e5", "rep", D(1917, 1, 1), D(1918, 3, 3), "NY"),
    (9, "e5", "rep", D(1920, 2, 29), D(1921, 3, 3), "NY"),
    (10, "e6", "sen", D(2021, 1, 3), D(2027, 1, 3), "CA"),
    (11, "e7", "del", D(1999, 6, 1), None, "PR"),
]
PEOPLE = [("e1", "F"), ("e2", "M"), ("e3", "F"), ("e4", "M"), ("e5", "M"), ("e6", "F"), ("e8", "F")]
# court index number, borough
CASES = [("c1", "north"), ("c1", "north"), ("c2", "north"), ("c2", "south"), (None, "east"), ("c3", None)]


def _row(schema, **values):
    return Row(**{f.name: values.get(f.name) for f in schema.fields})


def write_fixture(spark: SparkSession, folder: str) -> str:
    terms = [
        _row(TERMS_SCHEMA, term_id=i, id_bioguide=e, term_number=1, term_type=t, term_start=s, term_end=x, state=st)
        for i, e, t, s, x, st in TERMS
    ]
    people = [_row(LEGISLATORS_SCHEMA, id_bioguide=e, full_name=e, first_name=e, last_name=e, gender=g) for e, g in PEOPLE]
    loaded = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    evictions = [
        _row(EVICTIONS_SCHEMA, court_index_number=c, docket_number=i, borough=b, executed_date=D(2023, 1, 1), loaded_at=loaded)
        for i, (c, b) in enumerate(CASES)
    ]
    spark.createDataFrame(terms, TERMS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/legislators_terms.parquet")
    spark.createDataFrame(people, LEGISLATORS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/legislators.parquet")
    spark.createDataFrame(evictions, EVICTIONS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/evictions.parquet")
    return folder
