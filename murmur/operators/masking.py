"""Profanity masking (exact and fuzzy) and the intake text processing chain."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.functions.fuzzy import lcs_lengths
from murmur.functions.pii import mask_pii_intake, mask_pronouns
from murmur.functions.text import strip_non_alphanumeric, strip_whitespace
from murmur.operators.features import distinct_docs, doc_key

BATCH_EN_PLACEHOLDER = "<abusive_data>"
BATCH_HI_PLACEHOLDER = "<गाल>"
INTAKE_PLACEHOLDER = "<abusive_data>"
FUZZY_THRESHOLD = 90.0

# Lexicons up to this size are inlined into the expression as a hash set (InSet);
# larger ones are matched with a join over the distinct texts instead.
MAX_INLINE_WORDS = 5000


def load_lexicon(df: DataFrame) -> DataFrame:
    """Clean (language, word) lookup: trimmed, no NULL or empty word, no repeats; case kept."""
    return (
        df.select(F.col("language"), strip_whitespace(F.col("word")).alias("word"))
        .where(F.col("language").isNotNull() & F.col("word").isNotNull() & (F.col("word") != ""))
        .distinct()
    )


def lexicon_words(lexicon: DataFrame, language: str) -> DataFrame:
    return lexicon.where(F.col("language") == language).select("word").distinct()


def _small_word_list(words: DataFrame) -> list[str] | None:
    """The words as a list when there are at most MAX_INLINE_WORDS of them, else None."""
    rows = words.limit(MAX_INLINE_WORDS + 1).collect()
    if len(rows) > MAX_INLINE_WORDS:
        return None
    return sorted(r[0] for r in rows)


def _replace_tokens(text: Column, words: list[str], placeholder: str) -> Column:
    if not words:
        return text
    pieces = F.split(text, " ", -1)
    masked = F.transform(pieces, lambda p: F.when(p.isin(words), F.lit(placeholder)).otherwise(p))
    return F.array_join(masked, " ")


def mask_tokens(df: DataFrame, col: str, out_col: str, words: DataFrame, placeholder: str) -> DataFrame:
    """``out_col`` = ``col`` with every space-separated piece equal to a word replaced.

    Pieces are rejoined with single spaces, so empty pieces, tabs and newlines are kept.
    A small lexicon is inlined as a hash set; a large one is matched by exploding the
    distinct texts, joining the pieces to the lexicon, and joining the masked texts back.
    """
    small = _small_word_list(words)
    if small is not None:
        return df.withColumn(out_col, _replace_tokens(F.col(col), small, placeholder))
    texts = df.select(F.col(col).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    pieces = texts.select("_t", F.posexplode(F.split("_t", " ", -1)).alias("_pos", "_piece"))
    hit = words.select(F.col("word").alias("_piece"), F.lit(True).alias("_hit"))
    marked = pieces.join(hit, "_piece", "left").select(
        "_t", "_pos", F.when(F.col("_hit"), F.lit(placeholder)).otherwise(F.col("_piece")).alias("_piece")
    )
    rebuilt = marked.groupBy("_t").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_piece"))), lambda s: s["_piece"]), " ").alias("_masked")
    )
    return df.join(rebuilt, df[col].eqNullSafe(rebuilt["_t"]), "left").withColumn(out_col, F.col("_masked")).drop("_t", "_masked")


def mask_lexicon(df: DataFrame, lexicon: DataFrame,
                 en_placeholder: str = BATCH_EN_PLACEHOLDER, hi_placeholder: str = BATCH_HI_PLACEHOLDER) -> DataFrame:
    """Write abuse_free_complaint and abuse_free_complaint_hindi; originals stay."""
    out = mask_tokens(df, "complaint", "abuse_free_complaint", lexicon_words(lexicon, "en"), en_placeholder)
    return mask_tokens(out, "complaint_hindi", "abuse_free_complaint_hindi", lexicon_words(lexicon, "hi"), hi_placeholder)


def process_hindi(df: DataFrame, lexicon: DataFrame, col: str = "complaint_hindi",
                  out_col: str = "processed_text") -> DataFrame:
    """Intake Hindi processing: exact lexicon pieces become '<abusive_data>', then strip."""
    out = mask_tokens(df, col, out_col, lexicon_words(lexicon, "hi"), INTAKE_PLACEHOLDER)
    return out.withColumn(out_col, strip_whitespace(out_col))


# ---- fuzzy matching -------------------------------------------------------------------

def english_stop_words() -> list[str]:
    """Spark's standard English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


_lcs_udf = F.pandas_udf(lcs_lengths, T.IntegerType())


def fuzzy_matches(tokens: DataFrame, words: DataFrame, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Distinct tokens scoring at least ``threshold`` against some lexicon word.

    The score is 200 * LCS / (len(a) + len(b)). Candidates are limited without loss:
    (1) a length band, as an equi-join on token length against each word's compatible
    lengths (the planner broadcasts the lexicon side when it is small), then (2) Levenshtein distance,
    since score >= t implies 100 * lev <= (100 - t) * (len(a) + len(b)) (a substitution
    costs one edit but two insert/delete steps). Only the
    survivors get the exact LCS, computed in an Arrow-batched pandas UDF.
    """
    ratio = threshold / (200.0 - threshold)  # shorter/longer length bound
    w = words.select(F.col("word"), F.length("word").alias("_lw"))
    band = w.select(
        "word",
        F.explode(
            F.sequence(
                F.greatest(F.lit(1), F.ceil(F.col("_lw") * ratio).cast("int")),
                F.floor(F.col("_lw") / ratio).cast("int"),
            )
        ).alias("_lt"),
    )
    cand = tokens.select("token", F.length("token").alias("_lt")).join(band, "_lt")
    total = F.length("token") + F.length("word")
    cand = cand.where(F.levenshtein("token", "word") * F.lit(100.0) <= F.lit(100.0 - threshold) * total + F.lit(1e-9))
    scored = cand.withColumn("_lcs", _lcs_udf("token", "word"))
    hit = scored.where(F.col("_lcs") * F.lit(200.0) >= F.lit(threshold) * total - F.lit(1e-9))
    return hit.select("token").distinct()


def mask_lexicon_fuzzy(df: DataFrame, lexicon: DataFrame, col: str = "complaint", out_col: str = "masked_text",
                       prepare: bool = True, threshold: float = FUZZY_THRESHOLD,
                       placeholder: str = INTAKE_PLACEHOLDER) -> DataFrame:
    """Mask English words that closely resemble a profanity word.

    With ``prepare`` the text is first lower-cased and stripped to ASCII letters, digits
    and whitespace. Tokens (pieces between single spaces) that are not stop words are
    scored against the English lexicon; every whole-word occurrence (any case) of a
    matched token of the row becomes the placeholder. The token vocabulary is built
    once for all rows, so each distinct token is scored once.
    """
    text = strip_non_alphanumeric(F.lower(F.col(col))) if prepare else F.col(col)
    base = df.withColumn("_text", text)
    stop = english_stop_words()
    tokens = (
        base.select(F.explode(F.split("_text", " ", -1)).alias("token"))
        .where((F.col("token") != "") & ~F.col("token").isin(stop))
        .distinct()
    )
    matched = fuzzy_matches(tokens, lexicon_words(lexicon, "en"), threshold)
    hits = (
        distinct_docs(base, "_text")
        .select("doc", F.explode(F.array_distinct(F.split("_text", " ", -1))).alias("token"))
        .join(matched, "token", "left_semi")
        .groupBy("doc")
        .agg(F.array_sort(F.collect_set("token")).alias("_hits"))
    )
    pattern = F.concat(
        F.lit(r"(?iU)\b(?:"),
        F.array_join(F.transform("_hits", lambda t: F.concat(F.lit(r"\Q"), t, F.lit(r"\E"))), "|"),
        F.lit(r")\b"),
    )
    joined = base.withColumn("doc", doc_key("_text")).join(hits, "doc", "left").drop("doc")
    masked = F.when(F.col("_hits").isNull(), F.col("_text")).otherwise(
        F.regexp_replace(F.col("_text"), pattern, F.lit(placeholder))
    )
    return joined.withColumn(out_col, masked).drop("_text", "_hits")


def process_english(df: DataFrame, lexicon: DataFrame, col: str = "text", out_col: str = "processed_text") -> DataFrame:
    """Intake English processing: keep ASCII alphanumerics and whitespace, fuzzy profanity
    masking, intake personal-data masking, pronoun masking, then strip."""
    base = df.withColumn("_clean", strip_non_alphanumeric(F.col(col)))
    fuzzy = mask_lexicon_fuzzy(base, lexicon, col="_clean", out_col="_fz", prepare=False)
    out = fuzzy.withColumn(out_col, strip_whitespace(mask_pronouns(mask_pii_intake(F.col("_fz")))))
    return out.drop("_clean", "_fz")


def process_by_language(df: DataFrame, lexicon: DataFrame, col: str = "text", language_col: str = "language",
                        out_col: str = "processed_text") -> DataFrame:
    """EN texts are lower-cased and go through English processing; HI texts through Hindi
    processing; anything else gives ''. Both branches are computed as columns of one
    plan and picked per row, so the rows are never split and re-unioned."""
    lang = F.col(language_col)
    base = df.withColumn("_en", F.when(lang == "EN", F.lower(F.col(col)))).withColumn(
        "_hi", F.when(lang == "HI", F.col(col))
    )
    en = process_english(base, lexicon, col="_en", out_col="_en_out")
    both = process_hindi(en, lexicon, col="_hi", out_col="_hi_out")
    out = F.when(lang == "EN", F.col("_en_out")).when(lang == "HI", F.col("_hi_out")).otherwise(F.lit(""))
    return both.withColumn(out_col, out).drop("_en", "_hi", "_en_out", "_hi_out")
