"""Cleaning, counting and learning-curve steps on small inputs with known answers."""

from revlens.operators import prepare, profile


def test_columns_with_dotted_names(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "`r.id` int, `r.text` string, rating double")
    assert prepare.select_columns(df, ["r.text", "rating"]).collect() == [("a", 2.0)]
    assert prepare.rename_columns(df).columns == ["r_id", "r_text", "rating"]
    assert prepare.rename_columns(df, {"r.id": "id"}).columns == ["id", "r.text", "rating"]
    assert prepare.drop_columns(df, ["rating", "absent"]).columns == ["r.id", "r.text"]


def test_recoding(spark):
    df = spark.createDataFrame([(1, "POSITIVE"), (5, "NEGATIVE"), (9, "other"), (None, None)], "stars int, name string")
    assert [r.s for r in prepare.map_values(df, "stars", {1: "low", 5: "high"}, "s").collect()] == ["low", "high", None, None]
    assert [r.label for r in prepare.encode_label(df, "name").collect()] == [1, 0, None, None]


def test_missing_and_distinct_values(spark):
    df = spark.createDataFrame([("x", 1.0), ("N/A", float("nan")), (None, None), ("x", 1.0)], "a string, b double")
    assert {r["name"]: r["missing"] for r in profile.null_counts(df).collect()} == {"a": 2, "b": 2}
    assert profile.distinct_values(df.filter("a = 'x'"), ["a", "b"]).collect() == [("x", 1.0)]


def test_augmentation_adds_only_low_rated_complete_rows(spark):
    rows = lambda *r: spark.createDataFrame(list(r), "text string, rating double")
    out = prepare.augment_minority(rows(("a", 5.0), (None, 1.0)), [rows(("b", 3.0), ("c", 4.0), ("", 1.0), ("d", None))])
    assert sorted(r.text for r in out.collect()) == ["a", "b"]
