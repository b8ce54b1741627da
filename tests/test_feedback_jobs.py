"""Films under several entries, ratings after a showing, neighbour predictions and the change of models."""

from datetime import datetime

import numpy as np
import pytest
from marquee.operators import films, uptake
from marquee.operators.cleaning import valid_ratings
from marquee.plans import common


def at(text):
    return datetime.fromisoformat(f"2024-03-{text}")


def test_entries_of_one_film_are_folded(spark):
    catalog = spark.createDataFrame([(5, "Up (2009)"), (3, "  Up (2009) "), (4, "up (2009)"), (6, None), (7, None),
                                     (8, "  "), (9, "")], "movie_id long, title string")
    ids = films.film_ids(catalog)
    assert {tuple(r) for r in ids.collect()} == {(5, 3), (3, 3), (4, 4), (6, 6), (7, 7), (8, 8), (9, 9)}
    clean = spark.createDataFrame([(1, 3, 2.0, at("01")), (1, 5, 4.0, at("02")), (2, 3, 5.0, None), (2, 5, 1.0, at("01")),
                                   (3, 3, 2.0, at("01")), (3, 5, 3.0, at("01")), (3, 99, 1.0, None)],
                                  common.CLEAN_SCHEMA)
    assert {tuple(r) for r in films.ratings_by_film(clean, ids).collect()} == {
        (1, 3, 4.0, at("02"), 2), (2, 3, 1.0, at("01"), 2), (3, 3, 3.0, at("01"), 2), (3, 99, 1.0, None, 1)}


def test_ratings_are_credited_to_the_latest_showing(spark):
    shown = spark.createDataFrame([
        (1, 1, 7, 70, at("01 10:00")), (2, 1, 7, 70, at("03 10:00")), (3, 1, 7, 70, at("03 10:00")),
        (4, 2, 7, 71, at("01 10:00")), (5, 1, 8, 70, at("01 10:00")), (6, 1, None, 70, at("01 10:00"))],
        "request_id long, position int, user_id long, movie_id long, asked_at timestamp")
    feed = spark.createDataFrame([
        (7, 70, 5.0, at("01 09:00"), at("01")),  # before any showing
        (7, 70, 2.0, at("02 08:00"), at("02")),  # a day later
        (7, 70, 2.0, at("02 08:00"), at("02")),  # the same delivery again
        (7, 70, 4.0, at("02 08:00"), at("02")),  # another rating of that instant
        (7, 70, 3.0, at("03 10:00"), at("03")),  # at the instant of two showings, so after the first one only
        (7, 70, 1.0, at("09 10:00"), at("09")),
        (7, 70, 9.0, at("09 10:00"), at("09")), (7, 70, 1.0, None, at("09")),  # no valid rating, no time
        (8, 71, 1.0, at("09 10:00"), at("09"))], "user_id long, movie_id long, rating float, ts timestamp, loaded_at timestamp")
    rows = uptake.uptake(shown, uptake.rating_events(valid_ratings(feed))).collect()
    assert {r.request_id: tuple(r)[4:] for r in rows} == {
        1: (3, at("02 08:00"), 4.0), 2: (0, None, None), 3: (1, at("09 10:00"), 1.0), 4: (0, None, None),
        5: (0, None, None), 6: (0, None, None)}
    assert len(rows) == 6
