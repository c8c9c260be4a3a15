"""English-to-Hindi translation of complaint texts, word by word, from a glossary.

A token is a run of letters, combining marks and digits. Tokens are replaced by their best entry in
the glossary, whatever their case, and everything between them stays as it was. Only the distinct
tokens of distinct texts meet the glossary, so neither a word in every text nor a text with many
copies makes the join large, and a glossary of any size will do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import is_blank
from murmur.operators.features import distinct_docs, doc_key

MAX_TOKENS = 512
TOKEN = r"[\p{L}\p{M}\p{Nd}]+"
_PIECES = TOKEN + r"|[^\p{L}\p{M}\p{Nd}]+"


def best_entries(glossary: DataFrame) -> DataFrame:
    """(token, translation) from (english, hindi, weight): per lower-cased word the entry of the
    highest weight, then the first in code-point order. Blank translations don't count."""
    return glossary.where(F.col("english").isNotNull() & ~is_blank("hindi")).groupBy(F.lower("english").alias("token")).agg(
        F.min(F.struct((-F.coalesce("weight", F.lit(0))).alias("order"), "hindi"))["hindi"].alias("translation"))


def text_pieces(text: str | Column, max_tokens: int = MAX_TOKENS) -> Column:
    """Tokens and what stands between them, in turn; a longer text ends with its last token allowed."""
    pieces = F.regexp_extract_all(text, F.lit(_PIECES), 0)
    before = F.when(F.get(pieces, F.lit(0)).rlike(TOKEN), 0).otherwise(1)  # whether something precedes the first token
    end = 2 * max_tokens - 1 + before
    return F.when(F.size(pieces) > end + 1, F.slice(pieces, 1, end)).otherwise(pieces)


def translate(rows: DataFrame, glossary: DataFrame, text_col: str = "complaint", out_col: str = "complaint_translated",
              max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``rows`` with the translation of each text; NULL stays NULL."""
    docs = distinct_docs(rows, text_col).select("doc", text_pieces("_text", max_tokens).alias("_pieces"))
    used = docs.select("doc", F.explode(F.array_distinct(F.transform("_pieces", F.lower))).alias("token"))
    known = used.join(best_entries(glossary), "token").groupBy("doc").agg(
        F.map_from_entries(F.collect_list(F.struct("token", "translation"))).alias("_known"))
    written = F.array_join(F.transform("_pieces", lambda p: F.coalesce(F.try_element_at("_known", F.lower(p)), p)), "")
    done = docs.join(known, "doc", "left").select("doc", written.alias(out_col))
    return rows.withColumn("doc", doc_key(text_col)).join(done, "doc", "left").drop("doc")
