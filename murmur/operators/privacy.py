"""Audit of personal data: what a table's texts hold, and what of it a curated copy still shows.

A value survives when its runs of letters and digits still stand in the curated text as successive whole
words, whatever is left of the punctuation between them. Only rows with a value are compared, by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values that punctuation gives away, so that a scrub before the masking would hide them.
ENTITIES = {
    "email_address": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9._%+-]*\.[A-Za-z]{2,}",
    "ssn_tin": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "ein": r"[0-9]{2}-[0-9]{7}",
    "credit_card_number": r"[0-9]{4}(?:-[0-9]{4}){3}",
}
_EDGE = r"[\p{L}\p{Nd}-]"


def values_of(text: str | Column, entity: str) -> Column:
    """All values of one entity with no letter, digit or hyphen next to them."""
    return F.regexp_extract_all(text, F.lit(f"(?<!{_EDGE})(?:{ENTITIES[entity]})(?!{_EDGE})"), 0)


def as_words(text: str | Column) -> Column:
    """The runs of letters and digits of a text in lower case, with a space before, between and after."""
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " ")), F.lit(" "))


def audit(raw: DataFrame, curated: DataFrame, columns: dict[str, list[str]], id_col: str = "complaint_id") -> DataFrame:
    """(text_column, entity, found, survived): distinct ids of ``raw`` with a value, and those of them whose
    curated texts still show it. ``columns`` maps each text column to the columns of ``curated`` to search."""
    values = [F.struct(F.lit(column).alias("text_column"), F.lit(entity).alias("entity"), values_of(column, entity).alias("found"))
              for column in columns for entity in ENTITIES]
    held = raw.select(id_col, F.explode(F.array(*values)).alias("v")).select(
        id_col, "v.text_column", "v.entity", F.explode("v.found").alias("value")).distinct()
    shown = curated.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(column).alias("text_column"), as_words(name).alias("words")) for column, names in columns.items() for name in names
    ])).alias("c")).select(id_col, "c.text_column", "c.words").where("words is not null")
    left = held.join(shown, [id_col, "text_column"]).where(F.contains("words", as_words("value"))).select(
        id_col, "text_column", "entity", F.lit(True).alias("survived"))
    counts = held.select(id_col, "text_column", "entity").distinct().join(left.distinct(), [id_col, "text_column", "entity"], "left").groupBy(
        "text_column", "entity").agg(F.count("*").alias("found"), F.count("survived").alias("survived"))
    every = raw.sparkSession.createDataFrame([(c, e) for c in columns for e in ENTITIES], "text_column string, entity string")
    return every.join(counts, ["text_column", "entity"], "left").fillna(0)
