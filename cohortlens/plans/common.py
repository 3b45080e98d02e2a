"""Shared loading helpers for the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.tables import load


def terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "legislators_terms")


def legislators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "legislators")


def evictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "evictions")
