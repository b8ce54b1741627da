"""Stored tables must survive late deliveries and unreadable files, and the model a change of machine."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators import model
from marquee.plans import ingest
from marquee.sources.schemas import VIEWERS


def test_an_older_delivery_leaves_newer_profiles_alone(spark, scratch):
    # made-up profile versions
    def deliver(*rows):
        spark.createDataFrame([(u, age, "F", "artist", "01234", dt.datetime(2024, 1, day)) for u, age, day in rows],
                              VIEWERS).write.mode("overwrite").parquet(f"{scratch}/viewers.parquet")
        return {r.user_id: r.age for r in ingest.current_viewers(spark, scratch).collect()}

    assert deliver((1, 30, 9), (2, 40, 9)) == {1: 30, 2: 40}
    assert deliver((1, 29, 2)) == {1: 30, 2: 40}


def test_an_unreadable_id_index_stops_the_job(spark, scratch):
    os.makedirs(f"{scratch}/index")
    with open(f"{scratch}/index/part-0.parquet", "w") as file:
        file.write("not a Parquet file, made up for the test")
    clean = spark.createDataFrame([(1, 2)], "user_id long, movie_id long")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        ingest.extend_id_index(spark, clean, f"{scratch}/index").collect()


def test_vectors_do_not_depend_on_the_number_of_tasks(spark):
    rng = np.random.default_rng(1)
    rows = [(int(u), int(m), float(rng.integers(1, 6))) for u in range(60) for m in rng.choice(40, 12, replace=False)]
    vectors = []
    for tasks in (1, 7):
        train = spark.createDataFrame(rows, "user_id long, movie_id long, rating double").repartition(tasks)
        _, users, _, _ = model.fit_als(train, model.AlsParams(rank=4, max_iter=5))
        vectors.append(np.array([r.features for r in users.orderBy("user_id").collect()]))
    assert np.abs(vectors[0] - vectors[1]).max() < 1e-5
