from pitchpulse.operators.quality import head_posts, prepare_enrich_input, validate_silver

COLS = "post_id string, source string, created_at string, match_name string, text_clean string, language string, language_group string, is_valid string"


def test_duplicate_ids_and_first_failure(spark):
    # Made-up silver rows with repeated and missing ids and texts.
    rows = [("1", "s", "c", "M", "text", "en", "en", "True")] * 3
    r = validate_silver(spark.createDataFrame(rows, COLS)).first()
    assert r["duplicate_ids"] == 2 and r["first_failure"] == "duplicate_ids"
    rows = [(None, "s", "c", "M", " ", "en", "en", "False"), ("2", "s", "c", "M", None, "en", "en", "x")]
    r = validate_silver(spark.createDataFrame(rows, COLS)).first()
    assert (r["null_post_ids"], r["null_texts"], r["blank_texts"]) == (1, 1, 1)
    assert r["first_failure"] == "null_post_id" and r["missing_columns"] == []
    r = validate_silver(spark.createDataFrame([], COLS)).first()
    assert r["first_failure"] == "empty"
    r = validate_silver(spark.createDataFrame([("1",)], "post_id string")).first()
    assert r["first_failure"] == "missing_columns" and r["missing_columns"][0] == "source"


def test_valid_flags(spark):
    flags = ["TRUE", "1", None, "True", "False ", "", "true"]
    rows = [(str(i), "s", "c", "Côte d'Ivoire!", "ok text", "pt", "pt", f) for i, f in enumerate(flags)]
    rows.append(("9", "s", "c", None, "　", "pt", "pt", "true"))
    out = prepare_enrich_input(spark.createDataFrame(rows, COLS)).collect()
    assert sorted(r["post_id"] for r in out) == ["0", "3", "6"]
    assert {r["match_id"] for r in out} == {"c_te_d_ivoire"} and {r["lang"] for r in out} == {"pt"}


def test_head_posts_follows_file_order(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/silver_posts.parquet")
    head = head_posts(silver, 50).collect()
    assert [r["position"] for r in head] == list(range(1, 51))
    valid = [r for r in silver.collect() if (r["is_valid"] or "").lower() == "true"
             and r["text_clean"] is not None and r["text_clean"].strip() != ""][:50]
    assert [r["post_id"] for r in head] == [r["post_id"] for r in valid]


def test_head_posts_across_files(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    # Made-up silver rows spread over several files; every third is invalid.
    rows = [(f"id{i}", "s", "c", "M", "text" if i % 3 else " ", "en", "en", "true")
            for i in range(60)]
    spark.createDataFrame(rows, COLS).repartition(5).write.parquet(f"{scratch}/silver")
    silver = spark.read.parquet(f"{scratch}/silver")
    want = []
    for path in sorted(glob.glob(f"{scratch}/silver/*.parquet")):
        for r in pq.read_table(path).to_pylist():
            if r["is_valid"].lower() == "true" and r["text_clean"].strip():
                want.append(r["post_id"])
    for n in (1, 7, 25, 100):
        got = head_posts(silver, n).orderBy("position").collect()
        assert [r["post_id"] for r in got] == want[:n]
        assert [r["position"] for r in got] == list(range(1, min(n, len(want)) + 1))
