"""Risk that a contract is in arrears (MORA) at its next snapshot.

Features come from each contract's own history at one lender (windows
partitioned by lender and contract, so one window partition is one
contract's snapshots): its current class and days status, days unpaid,
overdue share of the receivable, instalment progress, how often it was MORA
before, and the gap since its previous snapshot.  The label is whether its
next snapshot is MORA.  A logistic regression is trained with Spark ML on
the snapshots before a cut date and evaluated on the later ones; the
current snapshot of every contract (its lender's latest date) is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moraflow import schemas as S

NUMERIC_FEATURES = [
    "dias",
    "ratio_mora",
    "avance_cuotas",
    "historial_mora",
    "snapshots_previos",
    "dias_desde_anterior",
]
CATEGORICAL_FEATURES = ["clasificacion", "estado_dias"]


def _safe_ratio(num, den):
    """num / den as a double; 0 when either is missing or den is 0."""
    ratio = F.when(den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))
    return F.coalesce(ratio, F.lit(0.0))


def contract_features(fact: DataFrame) -> DataFrame:
    """One row per fact row with history features and, where the contract
    has a later snapshot, the label ``siguiente_mora``."""
    w = Window.partitionBy("empresa", "numero_contrato").orderBy("fecha_carga")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_mora = (F.col("clasificacion") == S.OVERDUE).cast("double")
    return fact.select(
        "fecha_carga",
        "empresa",
        "numero_contrato",
        "clasificacion",
        "estado_dias",
        F.coalesce(F.col("dias_impago").cast("double"), F.lit(0.0)).alias("dias"),
        _safe_ratio(F.col("valor_en_mora"), F.col("monto_por_cobrar")).alias("ratio_mora"),
        _safe_ratio(F.col("numero_cuota") * F.col("valor_cuota"), F.col("monto_total")).alias("avance_cuotas"),
        F.coalesce(F.avg(is_mora).over(before), F.lit(0.0)).alias("historial_mora"),
        F.count(F.lit(1)).over(before).cast("double").alias("snapshots_previos"),
        F.coalesce(F.datediff("fecha_carga", F.lag("fecha_carga").over(w)).cast("double"), F.lit(0.0)).alias(
            "dias_desde_anterior"
        ),
        (F.lead("clasificacion").over(w) == S.OVERDUE).cast("double").alias("siguiente_mora"),
    )


def _pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL_FEATURES], outputCols=[f"{c}_v" for c in CATEGORICAL_FEATURES], dropLast=False)
    vec = VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_v" for c in CATEGORICAL_FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="siguiente_mora", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def _unscored(current: DataFrame) -> DataFrame:
    return current.select(
        "fecha_carga",
        "empresa",
        "numero_contrato",
        "clasificacion",
        F.col("dias").alias("dias_impago"),
        F.lit(None).cast("double").alias("riesgo_mora"),
        F.lit(None).cast("string").alias("banda"),
    )


@dataclass
class RiskModel:
    scores: DataFrame
    held_out_auc: float | None
    held_out_accuracy: float | None


def score_contracts(fact: DataFrame, cut=None) -> RiskModel:
    """Train on labelled snapshots up to ``cut`` (by default the midpoint
    of the snapshot dates), evaluate on the later labelled ones, and score
    each lender's current snapshot."""
    features = contract_features(fact)
    labelled = features.where(F.col("siguiente_mora").isNotNull())
    if cut is None:
        bounds = labelled.agg(F.min("fecha_carga").alias("lo"), F.max("fecha_carga").alias("hi")).first()
        cut = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2 if bounds["lo"] else None
    latest = fact.groupBy("empresa").agg(F.max("fecha_carga").alias("fecha_carga"))
    current = features.join(latest, ["empresa", "fecha_carga"], "left_semi")
    if cut is None:
        # No contract has a later snapshot yet: nothing to learn from.
        return RiskModel(_unscored(current), None, None)
    train = labelled.where(F.col("fecha_carga") <= F.lit(cut))
    test = labelled.where(F.col("fecha_carga") > F.lit(cut))
    if train.limit(1).count() == 0:
        train = labelled
    model = _pipeline().fit(train)

    auc = accuracy = None
    scored_test = model.transform(test)
    if scored_test.select("siguiente_mora").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="siguiente_mora").evaluate(scored_test)
        accuracy = scored_test.agg(F.avg((F.col("prediction") == F.col("siguiente_mora")).cast("double"))).first()[0]

    p = vector_to_array(F.col("probability"))[1]
    scores = model.transform(current).select(
        "fecha_carga",
        "empresa",
        "numero_contrato",
        "clasificacion",
        F.col("dias").alias("dias_impago"),
        p.alias("riesgo_mora"),
        F.when(p >= 0.5, "alto").when(p >= 0.2, "medio").otherwise("bajo").alias("banda"),
    )
    return RiskModel(scores, auc, accuracy)
