"""Complaint-to-agent assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def log_language(log: DataFrame) -> DataFrame:
    """'English' when the English text is set, else 'Hindi'."""
    return log.withColumn(
        "language", F.when(F.col("abuse_free_complaints").isNotNull(), F.lit("English")).otherwise(F.lit("Hindi"))
    )


def assign_agents(log: DataFrame, agents: DataFrame) -> DataFrame:
    """Each log row gets the eligible agent at position (entity_id mod k) among the k
    available agents of its language and department (ordered by agent_id), or NULL.

    Agents are ranked once per (language, department) group; the log rows then meet the
    per-group sizes and the ranked agents through two equi-joins, so no log row is ever
    paired with every agent of its group.
    """
    dept = F.lower(F.trim(F.col("department")))
    eligible = agents.where(F.coalesce(F.col("available"), F.lit(False))).select(
        "agent_id", "language", dept.alias("_dept")
    )
    ranked = eligible.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("language", "_dept").orderBy("agent_id")) - 1
    )
    sizes = ranked.groupBy("language", "_dept").agg(F.count("*").alias("_k"))
    rows = log_language(log).withColumn("_dept", dept)
    sized = rows.join(sizes, ["language", "_dept"], "left").withColumn(
        "_pos", F.when(F.col("_k") > 0, F.pmod(F.col("entity_id"), F.col("_k")))
    )
    picked = sized.join(ranked, ["language", "_dept", "_pos"], "left")
    return picked.select("entity_id", "language", "department", "agent_id")
