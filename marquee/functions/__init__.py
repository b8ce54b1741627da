"""Column-level helpers: hashes, bins and display values."""

from marquee.functions.binning import bin_edge, bin_range, equal_width_bin
from marquee.functions.columns import (
    display_score,
    gender_label,
    min_max_scale,
    pair_hash,
    rating_label,
    short_title,
    similarity_pct,
    star_count,
    stars,
    title_case,
    valid_star,
)

__all__ = [
    "bin_edge", "bin_range", "equal_width_bin", "display_score", "gender_label",
    "min_max_scale", "pair_hash", "rating_label", "short_title", "similarity_pct",
    "star_count", "stars", "title_case", "valid_star",
]
