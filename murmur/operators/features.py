"""Label encoding, TF-IDF features, label keywords and fixed-length token encoding.

With a vocabulary of bounded size, each text is weighed in its own row, without a shuffle.
Label keywords, whose vocabulary has no bound, count the terms of a text in its own row too.
They and token encoding key texts by a 96-bit hash (two independent hashes).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, RegexTokenizer, StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from murmur.functions.labels import DEPARTMENT_LABELS, PRODUCT_LABELS, label_index
from murmur.sources.logs import write_step

# Terms: maximal runs of two or more word characters (letters, digits, underscore and
# combining marks, so Devanagari words with vowel signs stay whole), after lower-casing.
TERM_PATTERN = r"[\p{L}\p{N}\p{M}_]{2,}"
MAX_FEATURES = 5000
MAX_BROADCAST_TERMS = 1_000_000  # a larger table of terms is joined by shuffling
MAX_SEQUENCE_LENGTH = 128
PAD_ID, UNK_ID, CLS_ID, SEP_ID = 0, 1, 2, 3
FIRST_TERM_ID = 4


def doc_key(text: str | Column) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.struct(F.xxhash64(t).alias("h1"), F.hash(t).alias("h2"))


def terms_of(text: str | Column) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(t), F.lit(TERM_PATTERN), 0)


def term_runs(terms: Column) -> Column:
    """Each distinct one of ``terms``, repeated as often as it occurs, with spaces between; see ``split_run``. Terms are
    thus counted where their text is, and a task holds one text at a time. Terms have no white space."""
    return F.regexp_extract_all(F.array_join(F.sort_array(terms), " "), F.lit(r"(\S+)(?: \1(?!\S))*+"), 0)


def split_run(run: str) -> tuple[Column, Column]:
    """The term of a run and how often it occurs."""
    term = F.substring_index(F.col(run), " ", 1)
    return term, F.expr(f"(char_length({run}) + 1) div (char_length(substring_index({run}, ' ', 1)) + 1)")


def distinct_docs(rows: DataFrame, text_col: str) -> DataFrame:
    """(doc, text) for each distinct non-NULL text, hash-partitioned by doc."""
    return (
        rows.where(F.col(text_col).isNotNull())
        .select(doc_key(text_col).alias("doc"), F.col(text_col).alias("_text"))
        .groupBy("doc")
        .agg(F.any_value("_text").alias("_text"))
    )


def fit_idf(fit_rows: DataFrame, text_col: str, max_features: int | None = MAX_FEATURES,
            stop_words: list[str] | None = None) -> DataFrame:
    """(term, idf) for the vocabulary fitted on ``fit_rows`` (every row is a document,
    repeats included). With ``max_features`` the vocabulary keeps the terms of highest
    total count, ties by term."""
    rows = fit_rows.where(F.col(text_col).isNotNull())
    n_docs = rows.agg(F.count("*")).scalar()
    # Each text's distinct terms, then all of them: a task holds one number pair per term, whatever its texts.
    lists = rows.select(terms_of(text_col).alias("_terms")).select(
        F.posexplode(F.array(F.array_distinct("_terms"), F.col("_terms"))).alias("_repeats", "_terms"))
    found = lists.select("_repeats", F.explode("_terms").alias("term"))
    if stop_words:
        found = found.where(~F.col("term").isin(stop_words))
    stats = found.groupBy("term").agg(F.count_if(F.col("_repeats") == 1).alias("total"), F.count_if(F.col("_repeats") == 0).alias("df"))
    if max_features is not None:
        stats = stats.orderBy(F.desc("total"), F.asc("term")).limit(max_features)
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return stats.select("term", idf.alias("idf"), "df", "total")


def tfidf_stages(idf: DataFrame, text_col: str) -> list[Transformer]:
    """Pipeline stages that turn a text into the vector of its ``tfidf`` weights. ``idf`` is a fitted vocabulary of
    bounded size; term by term, it gives the vector's places in alphabetical order."""
    rows = idf.select("term", "idf").orderBy("term").collect() or [Row(term="", idf=0.0)]  # no text has the empty term
    tok = RegexTokenizer(inputCol=text_col, outputCol="_terms", pattern=TERM_PATTERN, gaps=False, toLowercase=True)
    counts = CountVectorizerModel.from_vocabulary([r.term for r in rows], inputCol="_terms", outputCol="_tf")
    weigh = ElementwiseProduct(inputCol="_tf", outputCol="_tfidf", scalingVec=Vectors.dense([r.idf for r in rows]))
    return [tok, counts, weigh, Normalizer(inputCol="_tfidf", outputCol="features", p=2.0)]


def weigh_terms(rows: DataFrame, idf: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """(keep..., term, weight): tf x idf over a vocabulary of bounded size, L2-normalised per row. Each row is
    weighed by itself, so nothing is shuffled and a task holds one text at a time."""
    stages = tfidf_stages(idf, "_text")
    terms = F.split(F.lit(" ".join(stages[1].vocabulary)), " ")  # a constant
    texts = rows.where(F.col(text_col).isNotNull()).select(*keep, F.col(text_col).alias("_text"))
    vector = F.unwrap_udt(F.col("features"))
    return PipelineModel(stages=stages).transform(texts).select(
        *keep, F.explode(F.arrays_zip(vector["indices"].alias("i"), vector["values"].alias("w"))).alias("_e")).select(
        *keep, F.get(terms, F.col("_e.i")).alias("term"), F.col("_e.w").alias("weight"))


def tfidf(rows: DataFrame, fit_rows: DataFrame, text_col: str = "complaint", id_cols: list[str] | None = None,
          max_features: int = MAX_FEATURES) -> DataFrame:
    """One row per input row and vocabulary term with non-zero weight.

    The vocabulary (at most ``max_features`` terms) is fitted on ``fit_rows``.
    """
    ids = id_cols or ["complaint_id"]
    idf = fit_idf(fit_rows, text_col, max_features)
    return weigh_terms(rows, idf, text_col, ids)


def label_keywords(rows: DataFrame, text_col: str = "complaint", label_col: str = "label", top_n: int = 10,
                   stop_words: list[str] | None = None) -> DataFrame:
    """Top terms per label by mean TF-IDF over all of the label's rows (zeros included).

    TF-IDF is fitted on all the rows with an uncapped vocabulary and stop words removed. A term's
    idf is the same in all texts, so texts are only summed by label and term, each divided by its
    length; the lengths are one number per distinct text. The top-n per label uses a window whose
    group limit Spark applies before the shuffle.
    """
    stop = StopWordsRemover.loadDefaultStopWords("english") if stop_words is None else stop_words
    data = rows.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(label_col).alias("label"), doc_key(text_col).alias("doc"), F.col(text_col).alias("_text"))
    idf = write_step(fit_idf(data, "_text", None, stop).select("term", "idf"), "idf")
    term, tf = split_run("_run")
    # the empty term counts how often a text is there
    words = data.select("doc", F.explode(F.concat(term_runs(terms_of("_text")), F.array(F.lit("")))).alias("_run")).select(
        "doc", term.alias("term"), tf.alias("tf"))
    known = F.broadcast(idf) if idf.count() <= MAX_BROADCAST_TERMS else idf
    squares = words.join(known, "term", "left").groupBy("doc").agg(
        F.sum(F.pow(F.col("tf") * F.col("idf"), 2)).alias("_squares"), F.count_if(F.col("term") == "").alias("_copies"))
    lengths = squares.where("_squares > 0").select("doc", F.sqrt(F.col("_squares") / F.col("_copies")).alias("_length"))
    sums = data.join(lengths, "doc").select("label", "_length", F.explode(term_runs(terms_of("_text"))).alias("_run")).select(
        "label", term.alias("term"), (tf / F.col("_length")).alias("_w")).groupBy("label", "term").agg(F.sum("_w").alias("_s"))
    label_n = data.groupBy("label").agg(F.count("*").alias("_n"))
    scores = sums.join(idf, "term").join(F.broadcast(label_n), "label").select(
        "label", F.col("term").alias("keyword"), (F.col("_s") * F.col("idf") / F.col("_n")).alias("score"))
    w = Window.partitionBy("label").orderBy(F.desc("score"), F.asc("keyword"))
    return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n).select(
        "label", F.col("rank").cast("int"), "keyword", "score"
    )


def encode_labels_fixed(df: DataFrame, product: str = "product", department: str = "department") -> DataFrame:
    """Positions in the configured label lists (NULL for an unlisted label)."""
    return df.withColumn("product_idx", label_index(product, PRODUCT_LABELS)).withColumn(
        "department_idx", label_index(department, DEPARTMENT_LABELS)
    )


MAX_CLASSES = 10_000


def fit_label_encoder(df: DataFrame, label: str) -> list[str]:
    """Sorted distinct labels (NULL read as ''): a class list, refused beyond MAX_CLASSES."""
    rows = (df.select(F.coalesce(F.col(label), F.lit("")).alias("v")).distinct()
            .orderBy("v").limit(MAX_CLASSES + 1).collect())
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} distinct values in {label}; not a label column")
    return [r.v for r in rows]


def encode_labels_fitted(df: DataFrame, label: str, classes: list[str] | None = None, out_col: str | None = None) -> DataFrame:
    """Encode a label by its position among the sorted training labels."""
    cls = fit_label_encoder(df, label) if classes is None else classes
    out = out_col or f"{label}_idx"
    filled = F.coalesce(F.col(label), F.lit(""))
    return df.withColumn(label, filled).withColumn(out, label_index(label, cls))


def fit_token_vocabulary(rows: DataFrame, text_col: str, max_size: int = 30000, min_count: int = 1) -> DataFrame:
    """(term, token_id): the most frequent corpus terms (ties by term) with ids from 4;
    0 to 3 are padding, unknown, start and end."""
    counts = (
        rows.where(F.col(text_col).isNotNull())
        .select(F.explode(terms_of(text_col)).alias("term"))
        .groupBy("term").agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )
    top = counts.orderBy(F.desc("n"), F.asc("term")).limit(max_size)
    w = Window.orderBy(F.desc("n"), F.asc("term"))
    return top.withColumn("token_id", (F.row_number().over(w) + (FIRST_TERM_ID - 1)).cast("int")).select("term", "token_id")


def encode_tokens(rows: DataFrame, vocab: DataFrame, text_col: str = "complaints", id_cols: list[str] | None = None,
                  max_length: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Fixed-length token ids with start/end markers, padding, attention and type masks.

    Every distinct text is encoded once: its terms are exploded with positions, joined to
    the (bounded, broadcast) vocabulary, and reassembled in order within the document's
    partition; unknown terms get the unknown id. Texts longer than the sequence keep their
    first max_length - 2 tokens, as a sequence classifier requires.
    """
    ids = id_cols or ["complaint_id"]
    docs = distinct_docs(rows, text_col)
    toks = docs.select("doc", F.posexplode(F.slice(terms_of("_text"), 1, max_length - 2)).alias("pos", "term"))
    coded = toks.join(F.broadcast(vocab), "term", "left").select(
        "doc", "pos", F.coalesce("token_id", F.lit(UNK_ID)).alias("token_id")
    )
    seqs = coded.groupBy("doc").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "token_id"))), lambda s: s["token_id"]).alias("_ids")
    )
    body = F.concat(F.array(F.lit(CLS_ID)), F.coalesce(F.col("_ids"), F.array().cast("array<int>")), F.array(F.lit(SEP_ID)))
    keyed = rows.select(*ids, F.col(text_col), doc_key(text_col).alias("doc"))
    joined = keyed.join(seqs, "doc", "left").withColumn("_body", body)
    pad = F.greatest(F.lit(0), F.lit(max_length) - F.size("_body"))
    input_ids = F.concat(F.col("_body"), F.array_repeat(F.lit(PAD_ID), pad))
    mask = F.concat(F.array_repeat(F.lit(1), F.size("_body")), F.array_repeat(F.lit(0), pad))
    return joined.select(
        *ids,
        input_ids.alias("input_ids"),
        mask.alias("attention_mask"),
        F.array_repeat(F.lit(0), F.lit(max_length)).alias("token_type_ids"),
    )
