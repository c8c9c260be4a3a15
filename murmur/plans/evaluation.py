"""Evaluation jobs over scored holdout rows: decoding, metrics, selection, fairness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from murmur.operators import evaluation as ev
from murmur.session import scratch_path
from murmur.sources.complaints import read_complaints
from murmur.sources.tables import HOLDOUT_SCORES, read_table


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.decode_argmax(read_table(spark, data_dir, HOLDOUT_SCORES))


def decode_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("model_name", "target", "complaint_id", "predicted_idx", "predicted_label")


_DECODED_CTE = """
WITH cfg AS (
  SELECT 'product' AS target, ['checking or savings account', 'credit / debt management & repair services',
    'credit / prepaid card services', 'money transfers', 'mortgage', 'payday loan', 'student loan', 'vehicle loan'] AS labels
  UNION ALL SELECT 'department', ['customer relations and compliance', 'loans and credit', 'fraud and security',
    'account services', 'payments and transactions']),
dec AS (
  SELECT h.*, CASE WHEN len(h.scores) > 0 AND len(h.scores) = len(c.labels)
                   THEN list_position(h.scores, list_max(h.scores)) - 1 END AS predicted_idx, c.labels
  FROM holdout_scores h LEFT JOIN cfg c USING (target)),
scored AS (SELECT *, labels[predicted_idx + 1] AS predicted_label FROM dec)
"""

DECODED_SQL = _DECODED_CTE + """
SELECT model_name, target, complaint_id, predicted_idx::INT AS predicted_idx, predicted_label FROM scored
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(_scored(spark, data_dir))


CONFUSION_SQL = _DECODED_CTE + """,
grid AS (SELECT DISTINCT s.model_name, s.target, t.l AS true_label, p.l AS predicted_label
         FROM scored s JOIN cfg c USING (target), unnest(c.labels) AS t(l), unnest(c.labels) AS p(l)),
cells AS (SELECT model_name, target, true_label, predicted_label, count(*) AS n FROM scored
          WHERE true_label IS NOT NULL AND predicted_label IS NOT NULL GROUP BY ALL)
SELECT g.model_name, g.target, g.true_label, g.predicted_label, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN cells c USING (model_name, target, true_label, predicted_label)
"""

_PER_LABEL_CTE = _DECODED_CTE + """,
valid AS (SELECT * FROM scored WHERE true_label IS NOT NULL AND predicted_label IS NOT NULL),
lab AS (SELECT DISTINCT model_name, target, true_label AS label FROM valid
        UNION SELECT DISTINCT model_name, target, predicted_label FROM valid),
cnt AS (
  SELECT l.model_name, l.target, l.label,
         count_if(v.true_label = l.label AND v.predicted_label = l.label) AS tp,
         count_if(v.predicted_label = l.label) AS n_pred,
         count_if(v.true_label = l.label) AS n_true
  FROM lab l JOIN valid v USING (model_name, target) GROUP BY ALL),
pl AS (
  SELECT model_name, target, label,
         CASE WHEN n_pred = 0 THEN 0.0 ELSE tp / n_pred END AS precision,
         CASE WHEN n_true = 0 THEN 0.0 ELSE tp / n_true END AS recall, n_true AS support FROM cnt),
plf AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pl),
wm AS (
  SELECT model_name, target,
         CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END AS precision,
         CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END AS recall,
         CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END AS f1
  FROM plf GROUP BY ALL),
best AS (
  SELECT target, model_name, f1, row_number() OVER (PARTITION BY target ORDER BY f1 DESC, model_name) AS r FROM wm)
"""


def per_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.per_label_metrics(_scored(spark, data_dir))


PER_LABEL_SQL = _PER_LABEL_CTE + "SELECT model_name, target, label, precision, recall, f1, support FROM plf"


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.weighted_metrics(_scored(spark, data_dir))


WEIGHTED_SQL = _PER_LABEL_CTE + "SELECT model_name, target, precision, recall, f1 FROM wm"


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.macro_metrics(_scored(spark, data_dir))


MACRO_SQL = _PER_LABEL_CTE + """
SELECT model_name, target, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1 FROM plf GROUP BY ALL
"""


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.select_best_model(ev.weighted_metrics(_scored(spark, data_dir)))


BEST_MODEL_SQL = _PER_LABEL_CTE + "SELECT target, model_name, f1 FROM best WHERE r = 1"


def promotion_gate(spark: SparkSession, data_dir: str, enabled: bool = True,
                   threshold: float = ev.PROMOTION_THRESHOLD) -> DataFrame:
    return ev.promotion_gate(select_best_model(spark, data_dir), enabled, threshold)


PROMOTION_SQL = _PER_LABEL_CTE + "SELECT target, model_name, f1, f1 > 0.2 AS promoted FROM best WHERE r = 1"


def slice_accuracy(spark: SparkSession, data_dir: str, slice_col: str = "true_label") -> DataFrame:
    return ev.slice_accuracy(_scored(spark, data_dir), slice_col)


_SLICE_CTE = _DECODED_CTE + """,
sa AS (
  SELECT model_name, target, true_label AS slice_value, count(*) AS n,
         avg(CASE WHEN predicted_label = true_label THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM scored WHERE true_label IS NOT NULL GROUP BY ALL)
"""

SLICE_ACCURACY_SQL = _SLICE_CTE + "SELECT model_name, target, slice_value, n, accuracy FROM sa"


def slice_fairness(spark: SparkSession, data_dir: str, slice_col: str = "true_label") -> DataFrame:
    return ev.slice_fairness(_scored(spark, data_dir), slice_col)


_FAIRNESS_CTE = _DECODED_CTE + """,
base AS (SELECT * FROM scored WHERE true_label IS NOT NULL),
sl AS (SELECT DISTINCT model_name, target, true_label AS slice_value FROM base),
g AS (SELECT sl.*, l.label FROM sl JOIN cfg c USING (target), unnest(c.labels) AS l(label)),
fair AS (
  SELECT g.model_name, g.target, g.slice_value, g.label,
    count_if(b.predicted_label = b.true_label) / count(*) AS accuracy,
    CASE WHEN count_if(b.true_label = g.label) = 0 THEN 0.0
         ELSE count_if(b.true_label = g.label AND b.predicted_label = g.label) / count_if(b.true_label = g.label) END AS tpr,
    CASE WHEN count_if(b.true_label <> g.label) = 0 THEN 0.0
         ELSE count_if(b.true_label <> g.label AND b.predicted_label = g.label) / count_if(b.true_label <> g.label) END AS fpr,
    count_if(b.predicted_label = g.label) / count(*) AS selection_rate
  FROM g JOIN base b ON b.model_name = g.model_name AND b.target = g.target AND b.true_label = g.slice_value
  GROUP BY ALL)
"""

SLICE_FAIRNESS_SQL = _FAIRNESS_CTE + "SELECT model_name, target, slice_value, label, accuracy, tpr, fpr, selection_rate FROM fair"


def bias_alerts(spark: SparkSession, data_dir: str, threshold: float = ev.BIAS_THRESHOLD) -> DataFrame:
    return ev.bias_alerts(ev.slice_accuracy(_scored(spark, data_dir)), threshold)


BIAS_ALERTS_SQL = _SLICE_CTE + "SELECT model_name, target, slice_value, n, accuracy FROM sa WHERE accuracy < 0.2"


def bias_audit(spark: SparkSession, data_dir: str, threshold: float = ev.BIAS_THRESHOLD,
               out_dir: str | None = None) -> DataFrame:
    """Fairness of each target's selected model, written as a report table."""
    scored = _scored(spark, data_dir)
    selected = ev.select_best_model(ev.weighted_metrics(scored))
    report = ev.bias_audit(scored, selected, threshold)
    path = out_dir or scratch_path(spark, "bias-report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def slice_thresholds(spark: SparkSession, data_dir: str, thresholds: dict[str, float] | None = None,
                     default: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    return ev.slice_thresholds(read_table(spark, data_dir, HOLDOUT_SCORES), thresholds, default)


SLICE_THRESHOLDS_SQL = _DECODED_CTE + """,
p AS (SELECT *, CASE WHEN len(scores) > 0 THEN 1.0 / list_sum(list_transform(scores, lambda x: exp(x - list_max(scores)))) END AS top_probability
      FROM scored)
SELECT model_name, target, complaint_id, language, top_probability,
       CASE WHEN top_probability >= CASE language WHEN 'en' THEN 0.5 WHEN 'hi' THEN 0.6 ELSE 0.5 END
            THEN predicted_label END AS predicted_label
FROM p
"""

METRICS_RECORD_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("per_label_precision", T.StringType()),
    T.StructField("per_label_recall", T.StringType()),
    T.StructField("per_label_f1", T.StringType()),
])


def write_metrics_records(records: DataFrame, path: str) -> None:
    """One JSON record file per (model, target)."""
    records.repartition("model_name", "target").write.mode("overwrite").partitionBy("model_name", "target").json(path)


def read_metrics_records(spark: SparkSession, path: str) -> DataFrame:
    """Gather the records with a declared schema (partition columns restored from paths)."""
    stored = T.StructType([f for f in METRICS_RECORD_SCHEMA.fields if f.name not in ("model_name", "target")]
                          + [T.StructField("model_name", T.StringType()), T.StructField("target", T.StringType())])
    return spark.read.schema(stored).json(path).select(*METRICS_RECORD_SCHEMA.fieldNames())


def metrics_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    path = out_dir or scratch_path(spark, "metrics")
    write_metrics_records(ev.metrics_records(_scored(spark, data_dir)), path)
    return read_metrics_records(spark, path)


def joint_slice_bias(spark: SparkSession, data_dir: str, threshold: float = ev.JOINT_THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """Write and return the accuracy of each model per combination of true product and department."""
    path = out_dir or scratch_path(spark, "joint-bias")
    ev.joint_slice_accuracy(_scored(spark, data_dir), threshold).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


JOINT_SLICES_SQL = _DECODED_CTE + """,
one AS (SELECT model_name, target, complaint_id, any_value(true_label) AS label, any_value(predicted_label) AS predicted
        FROM scored WHERE true_label IS NOT NULL GROUP BY ALL),
both_labels AS (SELECT p.model_name, p.complaint_id, p.label AS product, d.label AS department,
                       p.predicted IS NOT DISTINCT FROM p.label AS product_ok, d.predicted IS NOT DISTINCT FROM d.label AS department_ok
                FROM one p JOIN one d USING (model_name, complaint_id) WHERE p.target = 'product' AND d.target = 'department'),
judged AS (SELECT model_name, 'product' AS target, product, department, product_ok AS ok FROM both_labels
           UNION ALL SELECT model_name, 'department', product, department, department_ok FROM both_labels)
SELECT model_name, target, product, department, count(*) AS n, avg(ok::INT) AS accuracy, avg(ok::INT) < 0.8 AS alert
FROM judged GROUP BY ALL
"""


def holdout_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many holdout rows have a text that also occurs among the other complaints, and each model's accuracy without them."""
    return ev.leakage_audit(_scored(spark, data_dir), read_complaints(spark, data_dir).select("complaint_id", "complaint", "complaint_hindi"))


LEAKAGE_SQL = _DECODED_CTE + r""",
texts AS (SELECT complaint_id, 'en' AS language, lower(complaint) AS text FROM complaints_raw
          UNION ALL SELECT complaint_id, 'hi', lower(complaint_hindi) FROM complaints_raw),
filled AS (SELECT DISTINCT * FROM texts WHERE regexp_matches(text, '[^\s\p{Z}]')),
leaked AS (SELECT DISTINCT complaint_id, language, true AS leaked FROM filled f
           WHERE complaint_id IN (SELECT complaint_id FROM holdout_scores) AND (language, text) IN (
             SELECT (language, text) FROM filled WHERE complaint_id NOT IN (SELECT complaint_id FROM holdout_scores)))
SELECT model_name, target, count(*) AS n, count(leaked) AS n_leaked,
       avg((predicted_label IS NOT DISTINCT FROM true_label)::INT) AS accuracy,
       avg((predicted_label IS NOT DISTINCT FROM true_label)::INT) FILTER (leaked IS NULL) AS clean_accuracy
FROM scored LEFT JOIN leaked USING (complaint_id, language) WHERE true_label IS NOT NULL GROUP BY ALL
"""
