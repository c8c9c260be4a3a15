"""Model evaluation, selection, promotion and fairness audits over scored rows.

Scored rows carry (model_name, target, true_label, scores). Every metric is derived from
confusion cells — a grouped count with map-side combine — so the raw rows are scanned
once and everything after works on a table of at most models x labels^2 rows.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.labels import LABELS_BY_TARGET, labels_array
from murmur.functions.text import is_blank

GROUP = ["model_name", "target"]
PROMOTION_THRESHOLD = 0.2
BIAS_THRESHOLD = 0.2
JOINT_THRESHOLD = 0.8
DEFAULT_SLICE_THRESHOLDS = {"en": 0.5, "hi": 0.6}
DEFAULT_THRESHOLD = 0.5


def _ratio(num: Column, den: Column) -> Column:
    """num / den with 0 for 0/0 (and for a zero denominator)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def decode_argmax(df: DataFrame, scores: str = "scores", target: str = "target") -> DataFrame:
    """Add predicted_idx / predicted_label: the first position of the largest score.

    Both are NULL when the scores are empty or do not have one value per label.
    """
    labels = labels_array(F.col(target))
    s = F.col(scores)
    ok = (F.size(s) > 0) & (F.size(s) == F.size(labels))
    idx = F.when(ok, F.array_position(s, F.array_max(s)) - 1).cast("int")
    return df.withColumn("predicted_idx", idx).withColumn(
        "predicted_label", F.when(idx.isNotNull(), F.element_at(labels, idx + 1))
    )


def _label_grid(spark, with_pairs: bool) -> DataFrame:
    """The configured labels per target (with their list position), or all label pairs."""
    rows = []
    for target, labels in LABELS_BY_TARGET.items():
        if with_pairs:
            rows += [(target, t, p) for t in labels for p in labels]
        else:
            rows += [(target, t, i) for i, t in enumerate(labels)]
    schema = ("target string, true_label string, predicted_label string" if with_pairs
              else "target string, label string, _pos int")
    return spark.createDataFrame(rows, schema)


def cells(scored: DataFrame) -> DataFrame:
    """Confusion cells (model_name, target, true_label, predicted_label, n) over rows with a
    non-NULL truth and prediction."""
    return (
        scored.where(F.col("true_label").isNotNull() & F.col("predicted_label").isNotNull())
        .groupBy(*GROUP, "true_label", "predicted_label")
        .agg(F.count("*").alias("n"))
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts over every pair of configured labels of each target, zero cells included."""
    c = cells(scored)
    grid = scored.select(*GROUP).distinct().join(F.broadcast(_label_grid(scored.sparkSession, True)), "target")
    return (
        grid.join(c, [*GROUP, "true_label", "predicted_label"], "left")
        .select(*GROUP, "true_label", "predicted_label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def per_label_metrics(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per label seen in truth or prediction; 0/0 is 0."""
    c = cells(scored)
    roles = c.select(
        *GROUP,
        F.explode(
            F.array(
                F.struct(F.col("true_label").alias("label"), F.col("n").alias("t"), F.lit(0).cast("bigint").alias("p"),
                         F.when(F.col("true_label") == F.col("predicted_label"), F.col("n")).otherwise(0).alias("tp")),
                F.struct(F.col("predicted_label").alias("label"), F.lit(0).cast("bigint").alias("t"), F.col("n").alias("p"),
                         F.lit(0).cast("bigint").alias("tp")),
            )
        ).alias("r"),
    ).select(*GROUP, "r.*")
    agg = roles.groupBy(*GROUP, "label").agg(
        F.sum("tp").alias("tp"), F.sum("t").alias("n_true"), F.sum("p").alias("n_pred")
    )
    precision = _ratio(F.col("tp"), F.col("n_pred"))
    recall = _ratio(F.col("tp"), F.col("n_true"))
    out = agg.select(*GROUP, "label", precision.alias("precision"), recall.alias("recall"),
                     F.col("n_true").cast("bigint").alias("support"))
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select(*GROUP, "label", "precision", "recall", f1.alias("f1"), "support")


def weighted_metrics(scored: DataFrame) -> DataFrame:
    """Support-weighted precision, recall and F1 per model and target (0 when no support)."""
    m = per_label_metrics(scored)
    total = F.sum("support")
    return m.groupBy(*GROUP).agg(
        *[_ratio(F.sum(F.col(k) * F.col("support")), total).alias(k) for k in ("precision", "recall", "f1")]
    )


def macro_metrics(scored: DataFrame) -> DataFrame:
    """Unweighted means over all labels of each model and target."""
    m = per_label_metrics(scored)
    return m.groupBy(*GROUP).agg(*[F.avg(k).alias(k) for k in ("precision", "recall", "f1")])


def select_best_model(metrics: DataFrame, order_col: str = "model_name") -> DataFrame:
    """Per target, the candidate with the highest f1; the earlier candidate wins a tie."""
    w = Window.partitionBy("target").orderBy(F.desc("f1"), F.asc(order_col))
    return (
        metrics.withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .select("target", "model_name", "f1")
    )


def promotion_gate(selected: DataFrame, enabled: bool = True, threshold: float = PROMOTION_THRESHOLD) -> DataFrame:
    """promoted = enabled and f1 strictly above the threshold."""
    return selected.select(
        "target", "model_name", "f1", (F.lit(enabled) & F.coalesce(F.col("f1") > threshold, F.lit(False))).alias("promoted")
    )


def slice_accuracy(scored: DataFrame, slice_col: str = "true_label") -> DataFrame:
    """Accuracy per (model, target, slice); NULL truth rows are left out, NULL prediction
    counts as wrong; empty slices do not appear."""
    correct = F.coalesce(F.col("predicted_label") == F.col("true_label"), F.lit(False)).cast("double")
    return (
        scored.where(F.col("true_label").isNotNull())
        .groupBy(*GROUP, F.col(slice_col).cast("string").alias("slice_value"))
        .agg(F.count("*").alias("n"), F.avg(correct).alias("accuracy"))
    )


def slice_fairness(scored: DataFrame, slice_col: str = "true_label") -> DataFrame:
    """Per slice and configured label: accuracy and one-vs-rest TPR, FPR, selection rate.

    Cells are counted per (model, target, slice, truth, prediction); each slice's cells
    meet the target's label list (a broadcast of at most 8 labels), so the work after the
    first aggregate is bounded by slices x labels^3.
    """
    base = scored.where(F.col("true_label").isNotNull()).withColumn("slice_value", F.col(slice_col).cast("string"))
    c = base.groupBy(*GROUP, "slice_value", "true_label", "predicted_label").agg(F.count("*").alias("n"))
    labels = _label_grid(scored.sparkSession, False).drop("_pos")
    grid = c.select(*GROUP, "slice_value").distinct().join(F.broadcast(labels), "target")
    j = grid.join(c, [*GROUP, "slice_value"])
    t = F.col("true_label") == F.col("label")
    p = F.coalesce(F.col("predicted_label") == F.col("label"), F.lit(False))
    def s(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0))
    agg = j.groupBy(*GROUP, "slice_value", "label").agg(
        F.sum("n").alias("_n"),
        s(F.coalesce(F.col("predicted_label") == F.col("true_label"), F.lit(False))).alias("_ok"),
        s(t).alias("_t"),
        s(t & p).alias("_tp"),
        s(~t & p).alias("_fp"),
        s(p).alias("_p"),
    )
    return agg.select(
        *GROUP, "slice_value", "label",
        _ratio(F.col("_ok"), F.col("_n")).alias("accuracy"),
        _ratio(F.col("_tp"), F.col("_t")).alias("tpr"),
        _ratio(F.col("_fp"), F.col("_n") - F.col("_t")).alias("fpr"),
        _ratio(F.col("_p"), F.col("_n")).alias("selection_rate"),
    )


def joint_slice_accuracy(scored: DataFrame, threshold: float = JOINT_THRESHOLD) -> DataFrame:
    """Accuracy per model, target and pair of true labels (product, department), with an alert where it is
    strictly below the threshold.

    A model's rows for the two targets of a complaint meet in one aggregate. Complaints that lack one of them,
    or a true label, are left out; a NULL prediction is wrong; copies count once.
    """
    ok = F.coalesce(F.col("predicted_label") == F.col("true_label"), F.lit(False)).cast("int").alias("ok")
    judged = F.struct(F.col("true_label").alias("label"), ok)
    both = scored.where(F.col("true_label").isNotNull()).groupBy("model_name", "complaint_id").agg(
        *[F.min(F.when(F.col("target") == name, judged)).alias(name) for name in ("product", "department")]).where(
        "product is not null and department is not null")
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("target"), F.col(f"{name}.ok").alias("ok")) for name in ("product", "department")]))
    return both.select("model_name", F.col("product.label").alias("product"), F.col("department.label").alias("department"), each.alias("t")).groupBy(
        "model_name", "t.target", "product", "department").agg(F.count("*").alias("n"), F.avg("t.ok").alias("accuracy")).withColumn(
        "alert", F.col("accuracy") < threshold)


def leaked_complaints(holdout: DataFrame, complaints: DataFrame) -> DataFrame:
    """(complaint_id, language) of the holdout complaints whose text, in any case, also stands under an id that
    is not in the holdout. Texts are compared by digest, so one with many copies is one row."""
    held = holdout.select("complaint_id").distinct().withColumn("held", F.lit(True))
    texts = complaints.select("complaint_id", F.explode(F.array(
        F.struct(F.lit("en").alias("language"), F.col("complaint").alias("text")),
        F.struct(F.lit("hi").alias("language"), F.col("complaint_hindi").alias("text")))).alias("t")).where(~is_blank("t.text"))
    keyed = texts.select("complaint_id", "t.language", F.md5(F.lower("t.text")).alias("digest")).distinct().join(held, "complaint_id", "left")
    outside = keyed.where("held is null").select("language", "digest").distinct()
    return keyed.where("held").join(outside, ["language", "digest"], "left_semi").select("complaint_id", "language").distinct()


def leakage_audit(scored: DataFrame, complaints: DataFrame) -> DataFrame:
    """Accuracy per model and target over all rows with a true label, and over those that aren't leaked."""
    leaked = leaked_complaints(scored, complaints).withColumn("leaked", F.lit(True))
    ok = F.coalesce(F.col("predicted_label") == F.col("true_label"), F.lit(False)).cast("int")
    return scored.where(F.col("true_label").isNotNull()).join(leaked, ["complaint_id", "language"], "left").groupBy(*GROUP).agg(
        F.count("*").alias("n"), F.count("leaked").alias("n_leaked"), F.avg(ok).alias("accuracy"),
        F.avg(F.when(F.col("leaked").isNull(), ok)).alias("clean_accuracy"))


def bias_alerts(slices: DataFrame, threshold: float = BIAS_THRESHOLD) -> DataFrame:
    """Slices whose accuracy is strictly below the threshold."""
    return slices.where(F.col("accuracy") < threshold).select(*GROUP, "slice_value", "n", "accuracy")


def bias_audit(scored: DataFrame, selected: DataFrame, threshold: float = BIAS_THRESHOLD,
               slice_col: str = "true_label") -> DataFrame:
    """Slice fairness of each target's selected model, with an alert flag per slice."""
    chosen = scored.join(F.broadcast(selected.select("target", "model_name")), GROUP, "left_semi")
    fair = slice_fairness(chosen, slice_col)
    return fair.withColumn("alert", F.col("accuracy") < threshold).select(
        *GROUP, "slice_value", "label", "accuracy", "tpr", "fpr", "selection_rate", "alert"
    )


def slice_thresholds(scored: DataFrame, thresholds: dict[str, float] | None = None,
                     default: float = DEFAULT_THRESHOLD, slice_col: str = "language") -> DataFrame:
    """Softmax top probability per row; the decoded label only when it reaches the
    row's slice threshold, otherwise NULL (abstain)."""
    thr = DEFAULT_SLICE_THRESHOLDS if thresholds is None else thresholds
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(thr.items())])
    decoded = decode_argmax(scored)
    s = F.col("scores")
    top = F.array_max(s)
    denom = F.aggregate(s, F.lit(0.0), lambda acc, x: acc + F.exp(x - top))
    prob = F.when(F.size(s) > 0, F.lit(1.0) / denom)
    limit = F.coalesce(F.try_element_at(mapping, F.col(slice_col)), F.lit(default))
    return decoded.select(
        *GROUP, "complaint_id", F.col(slice_col).alias("language"), prob.alias("top_probability"),
        F.when(prob >= limit, F.col("predicted_label")).alias("predicted_label"),
    )


def metrics_records(scored: DataFrame) -> DataFrame:
    """One record per (model, target): weighted metrics and per-label lists as JSON arrays,
    in the target's configured label order (0 for a label without a value)."""
    w = weighted_metrics(scored)
    per = per_label_metrics(scored)
    labels = _label_grid(scored.sparkSession, False)
    grid = scored.select(*GROUP).distinct().join(F.broadcast(labels), "target")
    full = grid.join(per, [*GROUP, "label"], "left")
    lists = full.groupBy(*GROUP).agg(
        *[
            F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("_pos", F.coalesce(k, F.lit(0.0)).alias("v")))),
                                  lambda x: x["v"])).alias(f"per_label_{k}")
            for k in ("precision", "recall", "f1")
        ]
    )
    return w.join(lists, GROUP).select(*GROUP, "precision", "recall", "f1",
                                       "per_label_precision", "per_label_recall", "per_label_f1")
