"""Result folders: values survive a write and a read back, and a newer run replaces an older one."""

import pytest


def test_profile_upserts_ignore_order_and_replays(spark, scratch):
    import datetime as dt

    from marquee.plans.ingest import upsert_profiles
    from marquee.sources.schemas import VIEWERS

    # made-up profile versions for the test
    t0 = dt.datetime(2021, 1, 1)
    old = spark.createDataFrame([(1, 30, "M", "writer", "01234", t0), (2, 40, "F", "nurse", "99999", t0)], VIEWERS)
    new = spark.createDataFrame([(1, 31, "M", "editor", "01234", t0 + dt.timedelta(days=9))], VIEWERS)
    store = upsert_profiles(spark, new, f"{scratch}/users", batch_id=0)
    upsert_profiles(spark, old, f"{scratch}/users", batch_id=1)  # an older version arriving later
    upsert_profiles(spark, old, f"{scratch}/users", batch_id=1)  # and replayed
    got = sorted((r.user_id, r.age, r.occupation, r.zip) for r in store.current().collect())
    assert got == [(1, 31, "editor", "01234"), (2, 40, "nurse", "99999")]
