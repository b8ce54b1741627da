"""Reading MovieLens-style delimited files, and running the jobs on them."""

import os

from marquee.operators import catalog as cat
from marquee.operators import cleaning, stats
from marquee.sources import delimited


def write(path, data: bytes):
    with open(path, "wb") as f:
        f.write(data)


def test_delimited_files_feed_the_jobs(spark, scratch):
    # small made-up rows in the MovieLens-style layouts
    write(os.path.join(scratch, "u.data"), b"1\t10\t4\t880000000\n2\t10\t5\t880000100\n1\t11\t3\t880000200\n")
    flags = "|".join(["0"] * 19)
    sci_action = "|".join(["0", "1"] + ["0"] * 13 + ["1"] + ["0"] * 3)
    write(os.path.join(scratch, "u.item"),
          ("10|Caf\xe9 Nights (1995)|01-Jan-1995||http://example.org/10|" + sci_action + "\n").encode("latin-1")
          + ('11|Thing, The "Remake" (1982)||||' + flags + "\n").encode("latin-1"))
    write(os.path.join(scratch, "u.user"), b"1|24|M|technician|02139\n2|53|F|other|94043\n")
    genres = ["unknown", "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary", "Drama",
              "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western"]
    write(os.path.join(scratch, "u.genre"), "".join(f"{g}|{i}\n" for i, g in enumerate(genres)).encode() + b"\n")

    feed = delimited.read_ratings(spark, os.path.join(scratch, "u.data"))
    items = cat.item_catalog(delimited.read_items(spark, os.path.join(scratch, "u.item")),
                             delimited.read_genres(spark, os.path.join(scratch, "u.genre")))
    users = cleaning.current_profiles(delimited.read_users(spark, os.path.join(scratch, "u.user")))
    got = {r.movie_id: r for r in items.collect()}
    assert got[10].title == "Café Nights (1995)" and got[10].genres == ["Action", "Sci-Fi"] and got[10].year == "1995"
    assert got[11].title == 'Thing, The "Remake" (1982)' and got[11].genres == ["Unknown"]
    assert sorted(r.zip for r in users.collect()) == ["02139", "94043"]
    clean = cleaning.clean_ratings(feed)
    top = stats.most_rated(stats.item_stats(clean), items, 10).collect()
    assert [(r.movie_id, r.num_ratings) for r in top] == [(10, 2), (11, 1)]
