"""A feature table that is kept in line with the curated complaints by writing only what differs.

The table is a folder of Parquet files that only grows. Each synchronisation appends the rows that were added or
changed under a new version, and withdrawn rows with a mark; files of earlier versions stay as they are. An entity's
row is that of its latest version. A synchronisation that fails half-way leaves some changes out, which the next
one finds and writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.sources.logs import write_step
from murmur.sources.tables import read_written

VERSIONING = "version long, withdrawn boolean"


def _digest(columns: list[str]) -> Column:
    """Equal for equal rows; NULLs count as values of their own."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _versions(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """All rows ever written. Rows that were appended without a version are the oldest."""
    schema = T.StructType([*columns.fields, *T._parse_datatype_string(VERSIONING).fields])
    rows = read_written(spark, path, schema)
    return rows.withColumns({"version": F.coalesce("version", F.lit(0).cast("long")), "withdrawn": F.coalesce("withdrawn", F.lit(False))})


def _latest(versions: DataFrame, *columns: str) -> DataFrame:
    newest = F.max(F.struct("version", "withdrawn", *columns)).alias("r")
    return versions.groupBy("entity_id").agg(newest).where("not r.withdrawn").select("entity_id", *[F.col(f"r.{c}") for c in columns])


def read_features(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """The table as it stands: one row per entity with the given columns."""
    return _latest(_versions(spark, path, columns), *[c for c in columns.names if c != "entity_id"]).select(*columns.names)


def sync_features(today: DataFrame, path: str, dry_run: bool = False) -> DataFrame:
    """Bring the table under ``path`` in line with ``today``, one row per entity_id, and return (entity_id, change,
    feature_timestamp) for each entity that was 'added', 'changed' or 'removed'. With ``dry_run`` the table stays as
    it is. Only ids and digests are compared, so texts are moved for changed entities alone."""
    spark, columns = today.sparkSession, today.columns
    today = write_step(today, "features-today")
    versions = _versions(spark, path, today.schema)
    digest = _digest([c for c in columns if c != "entity_id"])
    old = _latest(versions.withColumn("digest", digest), "digest", "feature_timestamp")
    new = today.select("entity_id", digest.alias("new_digest"), F.col("feature_timestamp").alias("new_timestamp"))
    change = F.when(F.col("digest").isNull(), "added").when(F.col("new_digest").isNull(), "removed").when(
        F.col("digest") != F.col("new_digest"), "changed")
    changes = write_step(old.join(new, "entity_id", "full_outer").withColumn("change", change).where("change is not null").select(
        "entity_id", "change", F.when(F.col("change") == "removed", F.col("feature_timestamp")).otherwise(F.col("new_timestamp")).alias(
            "feature_timestamp")), "feature-changes")
    if not dry_run and not changes.isEmpty():
        version = (versions.agg(F.max("version")).first()[0] or 0) + 1
        written = today.join(changes.where("change <> 'removed'").select("entity_id"), "entity_id", "left_semi")
        gone = changes.where("change = 'removed'").select("entity_id", "feature_timestamp", F.lit(True).alias("withdrawn"))
        written.withColumn("withdrawn", F.lit(False)).unionByName(gone, allowMissingColumns=True).withColumn(
            "version", F.lit(version).cast("long")).write.mode("append").parquet(path)
    return changes
