"""Training-data and model jobs.

The labelled source is the raw complaint table after label standardisation (lower-cased,
catch-all and NULL products dropped, synonyms mapped).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.labels import LABELS_BY_TARGET
from murmur.operators import backtest, mitigation, softmax
from murmur.operators import cleaning as c
from murmur.operators import drift as dr
from murmur.operators import evaluation as ev
from murmur.operators import features as fe
from murmur.operators import models as mo
from murmur.operators import sampling as sa
from murmur.plans.curation import STANDARD_LABELS_SQL, curated_count, log_training_run
from murmur.session import scratch_path
from murmur.sources import complaints as src
from murmur.sources import logs
from murmur.sources.logs import write_step
from murmur.sources.tables import DRIFT_LOG, read_table

SPLIT_DATE = "2020-01-01"


def labelled_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.standardize_labels(src.read_complaints(spark, data_dir))


def _before(col: str = "date_received"):
    return F.col(col) < F.lit(SPLIT_DATE).cast("date")


def _training_source(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    s = labelled_source(spark, data_dir)
    return s.select("complaint_id", "date_received", F.col("complaint").alias("complaint_english"),
                    "complaint_hindi", F.col(label).alias("label"))


def undersample(spark: SparkSession, data_dir: str, label: str = "product", start_year: int = 2018,
                end_year: int = 2020, min_count: int = 500) -> DataFrame:
    rows = _training_source(spark, data_dir, label).where(sa.in_year_range("date_received", start_year, end_year))
    return sa.undersample(rows.drop("date_received"), "label", min_count)


def unpivot_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.unpivot_languages(_training_source(spark, data_dir, "product"))


STACKED_SQL = f"""
WITH s AS ({STANDARD_LABELS_SQL.replace("SELECT complaint_id,", "SELECT complaint_id, complaint, complaint_hindi,", 1)})
SELECT complaint_id, 'complaint_english' AS source_column, complaint AS complaints, product AS label FROM s
UNION ALL
SELECT complaint_id, 'complaint_hindi', complaint_hindi, product FROM s
"""


def stratified_split(spark: SparkSession, data_dir: str, holdout_share: float = sa.HOLDOUT_SHARE,
                     seed: int = sa.SEED) -> DataFrame:
    return sa.stratified_split(unpivot_languages(spark, data_dir), "label", holdout_share=holdout_share, seed=seed)


def build_training_set(spark: SparkSession, data_dir: str, label: str = "product", start_year: int = 2018,
                       end_year: int = 2020, min_count: int = 500, out_dir: str | None = None) -> DataFrame:
    """Balance a year range, stack both languages, split 80/20 by label; writes the train
    and holdout tables and returns all stacked rows with their split. A complaint that is
    stored several times counts once."""
    rows = _training_source(spark, data_dir, label).where(
        sa.in_year_range("date_received", start_year, end_year) & F.col("label").isNotNull())
    once = rows.groupBy("complaint_id").agg(F.min(F.struct("label", "complaint_english", "complaint_hindi")).alias("r"))
    balanced = sa.undersample(once.select("complaint_id", "r.*"), "label", min_count)
    split = sa.stratified_split(sa.unpivot_languages(balanced), "label")
    out = out_dir or scratch_path(spark, "training-set")
    split.write.mode("overwrite").parquet(f"{out}/stacked")
    stacked = spark.read.parquet(f"{out}/stacked")
    for name in ("train", "holdout"):
        stacked.where(F.col("split") == name).drop("split").write.mode("overwrite").parquet(f"{out}/{name}")
    return stacked.select("complaint_id", "source_column", "complaints", "label", "split")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.random_split(src.read_complaints(spark, data_dir).select("complaint_id"))


def drop_unseen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    s = labelled_source(spark, data_dir).select("complaint_id", "date_received", "product")
    train = s.where(_before())
    valid = s.where(~_before())
    return sa.drop_unseen_labels(valid, train, "product").select("complaint_id", "product")


SEEN_LABELS_SQL = f"""
WITH s AS ({STANDARD_LABELS_SQL.replace("SELECT complaint_id,", "SELECT complaint_id, date_received,", 1)})
SELECT complaint_id, product FROM s
WHERE date_received >= DATE '2020-01-01'
  AND product IN (SELECT product FROM s WHERE date_received < DATE '2020-01-01')
"""


def ordered_split(spark: SparkSession, data_dir: str, train_share: float = sa.TRAIN_SHARE) -> DataFrame:
    return sa.ordered_split(src.read_complaints(spark, data_dir).select("complaint_id"), "complaint_id", train_share)


ORDERED_SPLIT_SQL = """
WITH r AS (SELECT complaint_id, row_number() OVER (ORDER BY complaint_id) AS pos, count(*) OVER () AS n FROM complaints_raw)
SELECT complaint_id, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'validation' END AS split FROM r
"""


def oversample(spark: SparkSession, data_dir: str, label: str = "product") -> DataFrame:
    rows = labelled_source(spark, data_dir).select("complaint_id", "complaint", F.col(label).alias("label"))
    return sa.oversample(rows, "label")


def encode_labels_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.encode_labels_fixed(labelled_source(spark, data_dir)).select(
        "complaint_id", "product", "product_idx", "department", "department_idx"
    )


def encode_labels_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = src.read_complaints(spark, data_dir).select("complaint_id", "department")
    return fe.encode_labels_fitted(raw, "department")


FITTED_LABELS_SQL = """
WITH r AS (SELECT complaint_id, coalesce(department, '') AS department FROM complaints_raw),
c AS (SELECT department, (row_number() OVER (ORDER BY department) - 1)::INT AS department_idx
      FROM (SELECT DISTINCT department FROM r))
SELECT complaint_id, department, department_idx FROM r JOIN c USING (department)
"""


def encode_tokens(spark: SparkSession, data_dir: str, max_length: int = fe.MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Stacked training texts of both languages as fixed-length id sequences."""
    stacked = sa.unpivot_languages(_training_source(spark, data_dir, "product"))
    vocab = fe.fit_token_vocabulary(stacked, "complaints")
    return fe.encode_tokens(stacked, vocab, "complaints", ["complaint_id", "source_column"], max_length)


def _tfidf_fit_rows(raw: DataFrame) -> DataFrame:
    return raw.where(_before()).select("complaint")


def tfidf(spark: SparkSession, data_dir: str, max_features: int = fe.MAX_FEATURES) -> DataFrame:
    raw = src.read_complaints(spark, data_dir)
    return fe.tfidf(raw.select("complaint_id", "complaint"), _tfidf_fit_rows(raw), "complaint", max_features=max_features)


TFIDF_SQL = r"""
WITH fit AS (SELECT complaint FROM complaints_raw WHERE complaint IS NOT NULL AND date_received < DATE '2020-01-01'),
n AS (SELECT count(*) AS n FROM fit),
fit_docs AS (SELECT row_number() OVER () AS d, complaint FROM fit),
fit_terms AS (SELECT d, unnest(regexp_extract_all(lower(complaint), '[\p{L}\p{N}\p{M}_]{2,}')) AS term FROM fit_docs),
stats AS (SELECT term, count(*) AS total, count(DISTINCT d) AS df FROM fit_terms GROUP BY term),
vocab AS (SELECT term, ln((1 + n.n) / (1 + df)) + 1 AS idf FROM stats, n ORDER BY total DESC, term LIMIT 5000),
docs AS (SELECT row_number() OVER () AS r, complaint_id, complaint FROM complaints_raw WHERE complaint IS NOT NULL),
toks AS (SELECT r, complaint_id, unnest(regexp_extract_all(lower(complaint), '[\p{L}\p{N}\p{M}_]{2,}')) AS term FROM docs),
tf AS (SELECT r, complaint_id, term, count(*) AS tf FROM toks GROUP BY ALL),
w AS (SELECT r, complaint_id, term, tf * idf AS w FROM tf JOIN vocab USING (term))
SELECT complaint_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY r)) AS weight FROM w
"""


def label_keywords(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    rows = labelled_source(spark, data_dir).select("complaint", F.col("product").alias("label"))
    return fe.label_keywords(rows, "complaint", "label", top_n)


def _nb_fit(train: DataFrame, text_col: str, fit_rows: DataFrame):
    """Fit TF-IDF on ``fit_rows`` and naive Bayes on the (text, label) rows of ``train``."""
    idf = fe.fit_idf(fit_rows, text_col, fe.MAX_FEATURES).persist()
    params = mo.train_naive_bayes_texts(train, text_col, "label", idf)
    return params, idf


def train_naive_bayes(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Naive Bayes of product on TF-IDF (vocabulary fitted on the tfidf fit documents).
    Saves the parameters, vocabulary and label list; returns the parameters."""
    raw = src.read_complaints(spark, data_dir)
    s = c.standardize_labels(raw).where(F.col("complaint").isNotNull() & _before())
    train = s.select("complaint", F.col("product").alias("label"))
    params, idf = _nb_fit(train, "complaint", _tfidf_fit_rows(raw))
    path = model_dir or scratch_path(spark, "naive-bayes")
    idf.write.mode("overwrite").parquet(f"{path}/vocabulary")
    params.write.mode("overwrite").parquet(f"{path}/params")
    idf.unpersist()
    return spark.read.parquet(f"{path}/params")


def predict_batch(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every complaint text with the saved naive Bayes model."""
    path = model_dir or scratch_path(spark, "naive-bayes")
    if model_dir is None:
        train_naive_bayes(spark, data_dir, path)
    params = spark.read.parquet(f"{path}/params")
    idf = spark.read.parquet(f"{path}/vocabulary")
    raw = src.read_complaints(spark, data_dir).select("complaint_id", "complaint")
    return mo.naive_bayes_scores(raw, params, idf, "complaint")


def train_boosted_trees(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """One-vs-rest boosted trees of product on TF-IDF; trained before 2020, scored on the
    rest by the model reloaded from its saved artifact."""
    s = labelled_source(spark, data_dir).where(F.col("complaint").isNotNull())
    train = s.where(_before()).select("complaint", F.col("product").alias("label"))
    holdout = s.where(~_before()).select("complaint_id", "complaint", F.col("product").alias("true_label"))
    model = mo.fit_boosted_trees(train, "complaint", "label")
    path = model_dir or scratch_path(spark, "boosted-trees")
    mo.save_model(model, path)
    loaded = mo.load_model(path)
    return loaded.transform(holdout.withColumn("label", F.col("true_label"))).select(
        "complaint_id", "true_label", "predicted_label"
    )


def train_softmax_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                             max_passes: int = 2) -> DataFrame:
    """Multinomial cross-entropy classifier on both languages' texts with an ordered
    80/20 split; the weights with the best validation loss are saved and used."""
    stacked = sa.unpivot_languages(_training_source(spark, data_dir, "product")).where(F.col("complaints").isNotNull())
    split = write_step(sa.ordered_split(stacked, "complaint_id", extra_cols=["source_column", "complaints", "label"]), "ordered-split")
    valid = split.where(F.col("split") == "validation")
    path = model_dir or scratch_path(spark, "softmax")
    softmax.fit(split.where(F.col("split") == "train"), valid, "complaints", "label", max_passes).save(spark, path)
    model = softmax.load(spark, path)
    return model.scores(valid, "complaints").select(
        "complaint_id", "source_column", F.col("label").alias("true_label"), "predicted_label",
        F.lit(model.loss).alias("validation_loss"))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, how well a classifier of product does that is fitted on all earlier complaints."""
    rows = labelled_source(spark, data_dir).where(F.col("complaint").isNotNull())
    return backtest.yearly_backtest(rows.select(F.year("date_received").alias("year"), "complaint", F.col("product").alias("label")))


def mitigate_bias(spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: float = mitigation.THRESHOLD) -> DataFrame:
    """Fit a classifier of product on complaints before 2019, find the products it serves badly in 2019, refit it with
    their complaints oversampled, and report what each product gains or loses from 2020 on."""
    out = out_dir or scratch_path(spark, "bias-mitigation")
    rows = labelled_source(spark, data_dir).where("complaint is not null").select(
        F.year("date_received").alias("year"), F.col("complaint").alias("text"), F.col("product").alias("label"))
    train, audit, new = (rows.where(which).drop("year") for which in ("year < 2019", "year = 2019", "year >= 2020"))
    report = mitigation.mitigate_bias(train, audit, new, out, threshold).withColumnRenamed("label", "product")
    return mitigation.write_report(report, out, threshold).select("product", "n", "weak", "accuracy_before", "accuracy_after")


CANDIDATES = ["naive_bayes", "boosted_trees", "softmax_classifier"]


def _choose_min_count(rows: DataFrame, wanted: int) -> int:
    """``wanted`` when at least two labels reach it, else the largest smaller step that
    keeps two labels (small tables)."""
    per_label = rows.groupBy("label").count().select("count").limit(fe.MAX_CLASSES + 1).collect()
    counts = sorted((r[0] for r in per_label), reverse=True)
    for m in (wanted, 250, 100, 50, 20, 10, 5, 2, 1):
        if m <= wanted and len([x for x in counts if x >= m]) >= 2:
            return m
    return 1


def train_and_select(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_count: int = 500,
                     promotion_enabled: bool = True, threshold: float = ev.PROMOTION_THRESHOLD, target: str = "product") -> DataFrame:
    """Build the training set of the label ``target``, fit the three candidates, evaluate on the holdout, pick
    the best by weighted F1, audit bias of the selected model and decide promotion."""
    out = out_dir or scratch_path(spark, "train-and-select")
    in_range = _training_source(spark, data_dir, target).where(F.col("label").isNotNull() & sa.in_year_range("date_received", 2018, 2020))
    m = _choose_min_count(in_range, min_count)
    data = build_training_set(spark, data_dir, target, 2018, 2020, m, f"{out}/training_set").persist()
    train = data.where(F.col("split") == "train").where(F.col("complaints").isNotNull())
    holdout = data.where(F.col("split") == "holdout").where(F.col("complaints").isNotNull()).persist()
    key = ["complaint_id", "source_column"]
    predictions = []
    params, idf = _nb_fit(train, "complaints", train.select("complaints"))
    nb = mo.naive_bayes_scores(holdout, params, idf, "complaints", key)
    params.write.mode("overwrite").parquet(f"{out}/models/naive_bayes/params")
    idf.write.mode("overwrite").parquet(f"{out}/models/naive_bayes/vocabulary")
    predictions.append(("naive_bayes", nb.select(*key, "predicted_label")))
    gbt = mo.fit_boosted_trees(train, "complaints", "label")
    mo.save_model(gbt, f"{out}/models/boosted_trees")
    predictions.append(("boosted_trees", gbt.transform(holdout).select(*key, "predicted_label")))
    inner = sa.ordered_split(train, "complaint_id", extra_cols=["source_column", "complaints", "label"])
    soft = softmax.fit(inner.where("split = 'train'"), inner.where("split = 'validation'"), "complaints", "label")
    soft.save(spark, f"{out}/models/softmax_classifier")
    predictions.append(("softmax_classifier", soft.scores(holdout, "complaints").select(*key, "predicted_label")))
    truth = holdout.select(*key, F.col("label").alias("true_label"))
    scored = None
    for name, pred in predictions:
        # Copies of a holdout row share a key and a text, hence a prediction.
        rows = truth.join(pred.dropDuplicates(key), key, "left").select(
            F.lit(name).alias("model_name"), F.lit(target).alias("target"), "complaint_id",
            F.when(F.col("source_column") == "complaint_hindi", "hi").otherwise("en").alias("language"),
            "true_label", "predicted_label",
        )
        scored = rows if scored is None else scored.unionByName(rows)
    scored.write.mode("overwrite").parquet(f"{out}/holdout_predictions")
    scored = spark.read.parquet(f"{out}/holdout_predictions")
    metrics = ev.weighted_metrics(scored)
    position = F.create_map(*[x for i, n in enumerate(CANDIDATES) for x in (F.lit(n), F.lit(i + 1))])
    ranked = metrics.withColumn("position", position[F.col("model_name")].cast("int"))
    ranked.write.mode("overwrite").partitionBy("model_name").json(f"{out}/metrics_records")
    best = ev.select_best_model(ranked, order_col="position")
    gate = ev.promotion_gate(best, promotion_enabled, threshold)
    ev.bias_audit(scored, best).write.mode("overwrite").parquet(f"{out}/bias_report")
    gate.write.mode("overwrite").parquet(f"{out}/promotion")
    gate = spark.read.parquet(f"{out}/promotion")
    result = ranked.join(gate.select("model_name", F.lit(True).alias("selected"), F.col("promoted").alias("_p")),
                         "model_name", "left")
    holdout.unpersist()
    data.unpersist()
    idf.unpersist()
    return result.select(
        "model_name", "position", "precision", "recall", "f1",
        F.coalesce("selected", F.lit(False)).alias("selected"),
        F.coalesce("_p", F.lit(False)).alias("promoted"),
    )


RETRAINED = "target string, retrained boolean, model_name string, f1 double, promoted boolean"


def retrain_on_drift(spark: SparkSession, data_dir: str, run_time=None, out_dir: str | None = None, registry: str | None = None,
                     runs_log: str | None = None, min_count: int = 500) -> DataFrame:
    """When the drift log signals it, retrain the classifiers of product and department, and say for each whether the
    selected model was promoted.

    Models are saved under ``out_dir``. ``registry`` lists the promoted ones, the last of a target being the one that
    serves, so a new model takes over in one step and a failed run changes nothing. Each retrained target adds a row
    to ``runs_log``. Without the signal nothing is written.
    """
    targets = list(LABELS_BY_TARGET)
    if not dr.retrain_signal(read_table(spark, data_dir, DRIFT_LOG)).first()["retrain"]:
        return spark.createDataFrame([(target, False, None, None, None) for target in targets], RETRAINED)
    out = out_dir or scratch_path(spark, "retrained")
    at, curated = run_time or dt.datetime.now(), curated_count(spark, data_dir)
    rows = []
    for target in targets:
        best = train_and_select(spark, data_dir, f"{out}/{target}", min_count, target=target).where("selected").first()
        if best["promoted"]:
            logs.promote_model(spark, registry or f"{out}/serving", target, f"{out}/{target}/models/{best['model_name']}", at)
        log_training_run(spark, curated, at, runs_log or f"{out}/training_runs")
        rows.append((target, True, best["model_name"], best["f1"], best["promoted"]))
    return spark.createDataFrame(rows, RETRAINED)


KEYWORD_CSV_SCHEMA = "Label string, Keyword string, `Importance Score` double"


def write_keywords_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None, top_n: int = 10) -> DataFrame:
    """Write the per-label keyword report as a headed CSV (scores to 4 places, half to
    even) and read it back with a declared schema."""
    keywords = label_keywords(spark, data_dir, top_n).select(
        F.col("label").alias("Label"), F.col("keyword").alias("Keyword"),
        F.bround("score", 4).alias("Importance Score"),
    )
    path = out_dir or scratch_path(spark, "keywords-csv")
    keywords.write.mode("overwrite").option("header", "true").csv(path)
    return spark.read.schema(KEYWORD_CSV_SCHEMA).option("header", "true").csv(path)
