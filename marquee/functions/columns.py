"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid star values of a rating.
STAR_VALUES = (1.0, 2.0, 3.0, 4.0, 5.0)
FILLED_STAR = "★"
HOLLOW_STAR = "☆"


def valid_star(rating: Column) -> Column:
    """True when the rating is one of the whole star values 1..5 (never null)."""
    return F.coalesce(rating.isin(*STAR_VALUES), F.lit(False))


def pair_hash(seed: int, left: Column, right: Column) -> Column:
    """Unsigned 32-bit hash of ``'<seed>:<left>:<right>'``.

    The first 8 hex digits of the MD5 digest, read as an unsigned integer. It
    depends only on the pair, never on partitioning or row order.
    """
    text = F.concat_ws(":", F.lit(str(seed)), left.cast("string"), right.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def display_score(score: Column, digits: int = 2, cap: float = 5.0) -> Column:
    """Score rounded half to even at ``digits`` decimals, then capped (no floor)."""
    return F.least(F.lit(float(cap)), F.bround(score.cast("double"), digits))


def star_count(display: Column, most: int = 5) -> Column:
    """Whole stars for a display score: half-even rounding, clamped to 0..most."""
    return F.greatest(F.lit(0), F.least(F.lit(most), F.bround(display, 0).cast("int")))


def stars(count: Column, most: int = 5) -> Column:
    """``count`` filled stars followed by hollow stars up to ``most``."""
    return F.concat(F.repeat(F.lit(FILLED_STAR), count), F.repeat(F.lit(HOLLOW_STAR), F.lit(most) - count))


def short_title(title: Column, width: int = 20) -> Column:
    """The title, or its first ``width`` characters plus ``...`` when longer."""
    return F.when(F.length(title) > width, F.concat(F.substring(title, 1, width), F.lit("..."))).otherwise(title)


def gender_label(gender: Column) -> Column:
    """``Male`` for ``M``, ``Female`` for ``F``; other stored values pass through."""
    return F.when(gender == "M", "Male").when(gender == "F", "Female").otherwise(gender)


def title_case(text: Column) -> Column:
    """First letter of each space-separated word upper-cased, the rest lower-cased."""
    return F.initcap(text)


def rating_label(rating: Column) -> Column:
    """A star value as display text, such as ``4.0 ★``."""
    return F.format_string("%.1f " + FILLED_STAR, rating.cast("double"))


def similarity_pct(co_count: Column, audience: Column, cap: int = 100) -> Column:
    """``min(cap, floor(co_count / audience * 100))`` in double precision."""
    return F.least(F.lit(cap), F.floor(co_count.cast("double") / audience.cast("double") * 100.0).cast("int"))


def min_max_scale(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``; null when ``lo`` equals ``hi``."""
    return F.when(hi != lo, (x - lo) / (hi - lo))
