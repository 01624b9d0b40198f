"""Quality floors and laws of the trained models, on held-out rows of sf0.01."""

from pyspark.sql import functions as F
from pitchpulse.operators.language import train_language_model
from pitchpulse.plans.enrich import held_out_rows, overlay_topics, training_rows


def test_language_detection_floor(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/silver_posts.parquet")
    model = train_language_model(training_rows(silver))
    scored = model.predict(held_out_rows(silver), "predicted")
    comparable = scored.filter(F.col("language").isin("en", "fr", "es", "pt", "de"))
    acc = comparable.agg(F.avg((F.col("predicted") == F.col("language")).cast("int"))).first()[0]
    assert acc >= 0.75
    blank = model.predict(spark.createDataFrame([(None,), ("  ",), ("123 456",)], "text_clean string"))
    assert {r["language"] for r in blank.collect()} == {"unknown"}
    same = model.predict(silver).groupBy("text_clean").agg(F.countDistinct("language").alias("k"))
    assert same.filter("k > 1").count() == 0


def test_overlay_keeps_rows_and_rule_topics_below_threshold(spark, sf001):
    enriched = spark.read.parquet(f"{sf001}/enriched_posts.parquet").drop(
        "topic_id", "topic_label", "topic_method")
    few = enriched.limit(29)
    out = overlay_topics(few)
    assert out.count() == 29
    assert {r[0] for r in out.select("topic_method").distinct().collect()} == {"rule_based_fallback"}
    full = overlay_topics(enriched)
    assert full.count() == enriched.count()
    methods = {r[0] for r in full.select("topic_method").distinct().collect()}
    assert "cluster_sample" in methods


def test_language_quality_report(spark, sf001):
    from pitchpulse.plans.enrich import language_quality

    rows = {r["language"]: r for r in language_quality(spark, sf001).collect()}
    assert "unknown" not in rows and None not in rows
    assert all(0 <= r["agreeing"] <= r["posts"] for r in rows.values())
    en = rows["en"]
    assert en["agreement"] == en["agreeing"] / en["posts"] and en["agreement"] >= 0.75
