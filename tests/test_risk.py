"""The arrears risk model on held-out later snapshots."""

from pyspark.sql import functions as F

from moraflow.plans import jobs
from moraflow.plans.risk import contract_features, score_contracts
from tests.conftest import data_dir


def test_held_out_accuracy_beats_persistence(spark):
    fact = jobs.derived_star(spark, data_dir("sf0.01")).fact
    model = score_contracts(fact)
    assert model.held_out_auc is not None and model.held_out_auc > 0.8
    # Baseline: the next snapshot keeps the current class.
    labelled = contract_features(fact).where(F.col("siguiente_mora").isNotNull())
    cut = labelled.agg(F.min("fecha_carga").alias("lo"), F.max("fecha_carga").alias("hi")).first()
    mid = cut["lo"] + (cut["hi"] - cut["lo"]) / 2
    test = labelled.where(F.col("fecha_carga") > F.lit(mid))
    persistence = test.agg(
        F.avg(((F.col("clasificacion") == "MORA").cast("double") == F.col("siguiente_mora")).cast("double"))
    ).first()[0]
    assert model.held_out_accuracy >= persistence - 0.01
    scores = model.scores.collect()
    assert scores and all(0.0 <= r.riesgo_mora <= 1.0 for r in scores)


def test_scores_cover_each_lenders_current_contracts(spark):
    fact = jobs.derived_star(spark, data_dir("sf0.01")).fact
    latest = fact.groupBy("empresa").agg(F.max("fecha_carga").alias("fecha_carga"))
    current = fact.join(latest, ["empresa", "fecha_carga"], "left_semi").count()
    assert score_contracts(fact).scores.count() == current
