"""Jobs give the same rows wherever the files lie, however they are split, and
after an aborted run."""

import os

import pytest

from revlens.operators.text import collocation_score, collocations
from revlens.plans import ingest, profiling, sampling, scoring
from revlens.sources.exports import EXPORTS, read_reviews, read_table
from revlens.streaming.ingest import incremental_review_ingest, streaming_rating_counts
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def moved(spark, sf0001, tmp_path_factory):
    """The exports rewritten as folders of four shuffled part files."""
    folder = str(tmp_path_factory.mktemp("moved"))
    for _, name in EXPORTS:
        read_table(spark, f"{sf0001}/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", [sampling.review_sample_tenth, sampling.random_review_draws, sampling.stratified_fold_assignment])
def test_random_choices_follow_content(spark, sf0001, moved, job):
    assert rows(job(spark, sf0001)) == rows(job(spark, moved))


@pytest.mark.parametrize("job", [incremental_review_ingest, streaming_rating_counts])
def test_streams_read_folders_of_parts(spark, sf0001, moved, job):
    whole = rows(job(spark, sf0001))
    assert whole and whole == rows(job(spark, moved)) == rows(job(spark, moved, files_per_batch=1))


def test_store_passes_by_an_aborted_merge(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    first = rows(ingest.review_store_upsert(spark, sf0001, store))
    os.makedirs(f"{store}/v000003")  # a merge that never committed
    assert first == rows(ingest.review_store_upsert(spark, sf0001, store))


def test_merge_writes_only_the_buckets_it_touches(spark, sf0001, tmp_path):
    exports = read_reviews(spark, sf0001)
    parts = [exports[s].select(*ingest.STORE_COLUMNS) for s, _ in EXPORTS]
    store, other = str(tmp_path / "store"), str(tmp_path / "other")
    assert ingest.read_store(spark, store).count() == 0
    for part in parts:
        ingest.upsert_reviews(spark, store, part)
    for part in reversed(parts):
        ingest.upsert_reviews(spark, other, part)
    before = rows(ingest.read_store(spark, store))
    assert before == rows(ingest.read_store(spark, other))
    one = ingest.read_store(spark, store).orderBy("review_id").limit(1)
    later = one.withColumn("added", F.col("added") + F.expr("interval 900 days")).withColumn("title", F.lit("newer"))
    version = ingest.upsert_reviews(spark, store, later)
    assert len([n for n in os.listdir(version) if n.startswith("bucket=")]) == 1
    after = ingest.read_store(spark, store)
    assert after.count() == len(before) and len(set(before) - set(rows(after))) == 1
    assert after.filter("title = 'newer'").count() == 1


def test_months_are_utc(spark, sf0001):
    want = rows(profiling.monthly_sentiment_trend(spark, sf0001))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows(profiling.monthly_sentiment_trend(spark, sf0001)) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_truth_is_the_first_usable_rating(spark, tmp_path):
    # Made-up exports: review 1 has no rating in main, review 2 differs between exports.
    table = "review_id long, product_id long, reviews_text string, reviews_rating double"
    for name, ratings in (("reviews_main", (None, 2.0)), ("reviews_extra_a", (5.0, 5.0)), ("reviews_extra_b", (1.0, 5.0))):
        spark.createDataFrame([(k + 1, 7, "t", r) for k, r in enumerate(ratings)], table).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.review_id: (r.source, r.label) for r in scoring.review_truth(spark, str(tmp_path)).collect()}
    assert got == {1: ("extra_a", 1), 2: ("main", 0)}


def test_collocations_count_every_token(spark):
    texts = spark.createDataFrame([("red wine the 12",)] * 20 + [("the 7 of",)] * 20, "text string")
    stop = spark.createDataFrame([("the",), ("of",)], "term string")
    got = collocations(texts, stopwords=stop, threshold=1.0).collect()
    want = spark.range(1).select(collocation_score(*[F.lit(x) for x in (20.0, 20.0, 20.0, 140.0)])).first()[0]
    assert [(r.first, r.second, r.n) for r in got] == [("red", "wine", 20)] and abs(got[0].score - want) < 1e-9
