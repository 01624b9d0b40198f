import datetime as dt

from pitchpulse.operators.reactions import (reaction_posts, reaction_report, reaction_sweep,
                                            window_join)

T = dt.datetime(2030, 12, 1, 20, 0, 0, tzinfo=dt.timezone.utc)
EVENTS = "event_id string, match_id string, event_time timestamp, event_minute int, event_type string, description string"
POSTS = "post_id string, match_id string, created_at string, sentiment_label string, topic_label string"


def iso(delta_min, seconds=0):
    return (T + dt.timedelta(minutes=delta_min, seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S+00:00")


def frames(spark, posts, events):
    return spark.createDataFrame(posts, POSTS), spark.createDataFrame(events, EVENTS)


def test_window_boundaries(spark):
    # Made-up posts at t-w, t-w-1s, t, t+w-1s and t+w for an event at t, w = 15.
    posts = [("a", "m", iso(-15), "positif", "x"), ("b", "m", iso(-15, -1), "positif", "x"),
             ("c", "m", iso(0), "négatif", "y"), ("d", "m", iso(14, 59), "neutre", "y"),
             ("e", "m", iso(15), "positif", "x"), ("f", "other", iso(1), "positif", "x"),
             ("g", None, iso(1), "positif", "x"), ("h", "m", "01/12/2030 20:01", "positif", "x")]
    p, e = frames(spark, posts, [("ev", "m", T, 0, "Goal", "d")])
    got = {(r["post_id"], r["side"]) for r in window_join(reaction_posts(p), e, 15).collect()}
    assert got == {("a", "before"), ("c", "after"), ("d", "after")}


def test_report_figures_and_empty_event(spark):
    posts = [("a", "m", iso(-5), "positif", "x"), ("b", "m", iso(-3), "POSITIF", "y"),
             ("c", "m", iso(2), "négatif", "y"), ("d", "m", iso(3), "neutre", "y"),
             ("e", "m", iso(4), "négatif", None), ("f", "m", iso(5), "négatif", "x")]
    events = [("ev", "m", T, 12, "Goal", "desc"), ("empty", "z", T, 3, "Corner", None),
              ("notime", "m", None, 4, "Injury", "x")]
    p, e = frames(spark, posts, events)
    rows = {r["event_id"]: r for r in reaction_report(p, e, 15).collect()}
    ev = rows["ev"]
    assert (ev["posts_before"], ev["posts_after"]) == (2, 4)
    assert ev["volume_delta"] == 1.0 and ev["sentiment_before"] == 1.0
    assert ev["sentiment_after"] == -0.75 and ev["sentiment_delta"] == -1.75
    assert ev["correlation_strength"] == "forte"
    assert ev["dominant_topic_before"] == "x" and ev["dominant_topic_after"] == "y"
    assert ev["explanation"] == (
        "Après l'événement 'Goal' à la minute 12, le volume passe de 2 à 4 posts dans une "
        "fenêtre de 15 minutes. L'indice de sentiment évolue de 1.0 à -0.75. "
        "Le sujet dominant après l'événement est 'y'.")
    for name in ("empty", "notime"):
        r = rows[name]
        assert (r["posts_before"], r["posts_after"], r["volume_delta"]) == (0, 0, 0.0)
        assert r["dominant_topic_before"] == r["dominant_topic_after"] == "aucun"
        assert r["correlation_strength"] == "faible"
        assert "évolue de 0 à 0." in r["explanation"]


def test_strength_grades(spark):
    # before/after counts chosen to give each volume change; sentiment via labels.
    def case(n_before, n_after, before_label, after_label):
        posts = [(f"b{i}", "m", iso(-1), before_label, "x") for i in range(n_before)]
        posts += [(f"a{i}", "m", iso(1), after_label, "x") for i in range(n_after)]
        p, e = frames(spark, posts, [("ev", "m", T, 0, "Goal", "d")])
        return reaction_report(p, e, 15).first()["correlation_strength"]

    assert case(2, 3, "neutre", "positif") == "forte"      # +0.5 volume, +1 sentiment
    assert case(5, 6, "neutre", "neutre") == "moyenne"    # +0.2 volume
    assert case(4, 2, "neutre", "positif") == "moyenne"   # fall in volume, big sentiment move
    assert case(10, 1, "neutre", "neutre") == "faible"
    assert case(0, 0, "neutre", "neutre") == "faible"


def test_sweep_agrees_with_report(spark, sf001):
    enriched = spark.read.parquet(f"{sf001}/enriched_posts.parquet")
    events = spark.read.parquet(f"{sf001}/match_timeline.parquet")
    sweep = reaction_sweep(enriched, events).filter("window_minutes = 15")
    report = reaction_report(enriched, events).select(*sweep.columns)
    assert sweep.exceptAll(report).count() == 0 and report.exceptAll(sweep).count() == 0
    pairs = window_join(reaction_posts(enriched), events, 15).groupBy("event_id", "side").count()
    before = {r["event_id"]: r["count"] for r in pairs.filter("side = 'before'").collect()}
    for r in report.collect():
        assert before.get(r["event_id"], 0) == r["posts_before"]
