from pitchpulse.operators.event_tagging import (first_match_event, match_event_rows,
                                                orphan_events, match_rows, tag_posts)

# A small made-up event sheet: order matters, one null player, one null team,
# a hyphenated name and a minute above 99.
CLOCK = [
    ("00:00", "Arland vs Borvia", "Kickoff", "Arland", None, 1),
    ("00:07", "Arland vs Borvia", "Goal", "Borvia", "Lio Marsh", 2),
    ("00:55", "Arland vs Borvia", "Yellow Card", "Arland", "Jean-Luc Petit", 3),
    ("00:112", "Arland vs Borvia", "Penalty Shootout", None, None, 4),
    ("00:30", "Corvan vs Dresk", "Goal", "Dresk", "Ola Venn", 5),
    ("00:xx", "Corvan vs Dresk", "Full Time", None, None, 6),
]
SCHEMA = "event_time string, match string, event_type string, team string, player string, event_order int"


def tag(spark, texts):
    clock = spark.createDataFrame(CLOCK, SCHEMA)
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id int, text_clean string")
    return {r["post_id"]: r for r in tag_posts(posts, clock).collect()}


def test_first_event_in_sheet_order_wins(spark):
    got = tag(spark, ["lio marsh saves arland", "goal for dresk", "ola venn again",
                      "goalkeeper was great", "nothing here", "", None,
                      "jean luc petit booked", "jean-luc petit booked"])
    assert got[0]["event_order"] == 1          # team of the first event beats the player
    assert got[1]["event_order"] == 2          # first goal event, whatever the team
    assert got[2]["event_order"] == 5
    assert got[3]["event_order"] == 2          # no word boundaries
    assert got[4]["event_order"] is None
    assert got[5]["event_order"] is None       # empty text matches nothing
    assert got[6]["event_order"] is None
    assert got[7]["event_order"] is None       # hyphenated names need the hyphen
    assert got[8]["event_order"] == 3          # ... and then match the player
    assert got[1]["player"] == "Lio Marsh" and got[1]["match"] == "Arland vs Borvia"


def test_tagging_keeps_every_row(spark, odd):
    silver = spark.read.parquet(f"{odd}/silver_posts.parquet")
    clock = spark.read.parquet(f"{odd}/match_clock.parquet")
    assert first_match_event(silver, clock).count() == silver.count()


def test_match_dimensions(spark):
    clock = spark.createDataFrame(CLOCK, SCHEMA)
    rows = {r["event_order"]: r for r in match_event_rows(clock).collect()}
    assert rows[4]["minute"] == 112 and rows[6]["minute"] is None
    assert rows[1]["match_id"] == "arland_vs_borvia"
    assert (rows[1]["home_team"], rows[1]["away_team"]) == ("Arland", "Borvia")
    assert match_rows(clock).count() == 2
    assert orphan_events(match_event_rows(clock), match_rows(clock)).count() == 0


def brute_force_first_event(text, sheet):
    t = (text or "").lower()
    for r in sorted(sheet, key=lambda r: r["event_order"]):
        player, team = (r["player"] or "").lower(), (r["team"] or "").lower()
        if (player and player in t) or ("goal" in t and "goal" in (r["event_type"] or "").lower()) \
                or (team and team in t):
            return r["event_order"]
    return None


def test_tagging_agrees_with_brute_force_on_odd_tables(spark, odd):
    silver = spark.read.parquet(f"{odd}/silver_posts.parquet").select("post_id", "text_clean")
    clock = spark.read.parquet(f"{odd}/match_clock.parquet")
    sheet = clock.collect()
    tagged = first_match_event(silver, clock).select("text_clean", "event.event_order").collect()
    assert len(tagged) == silver.count()
    for r in tagged:
        assert r["event_order"] == brute_force_first_event(r["text_clean"], sheet)


def test_long_sheet_gives_the_same_answers(spark):
    # 6,000 made-up events whose names overlap, so that the scan must see every substring.
    rows = [(i, "A vs B", "Red Card", f"team{i % 700}", f"player {i}") for i in range(1, 6001)]
    clock = spark.createDataFrame(rows, "event_order int, match string, event_type string, "
                                        "team string, player string")
    posts = spark.createDataFrame([(0, "player 5999 of team12"), (1, "no one"), (2, None),
                                   (3, "xplayer 4321")], "post_id int, text_clean string")
    got = {r["post_id"]: r["event"] and r["event"]["event_order"]
           for r in first_match_event(posts, clock).collect()}
    assert got == {0: 1, 1: None, 2: None, 3: 4}


def test_rule_priority_and_clean_names(spark):
    clock = spark.createDataFrame(CLOCK, SCHEMA)
    posts = spark.createDataFrame([(0, "lio marsh saves arland"), (1, "jean luc petit booked"),
                                   (2, "goal by ola venn")], "post_id int, text_clean string")
    def orders(df):
        return {r["post_id"]: r["event"]["event_order"] if r["event"] else None
                for r in df.collect()}

    by_rule = orders(first_match_event(posts, clock, priority="rule"))
    assert by_rule == {0: 2, 1: None, 2: 5}
    cleaned = orders(first_match_event(posts, clock, clean_names=True))
    assert cleaned[1] == 3
