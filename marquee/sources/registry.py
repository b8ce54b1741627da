"""An append-only record of completed outputs under one folder.

Outputs are written to new, never-reused folders; when one is complete, an empty
file in ``<folder>/_registry`` names it. Readers take the newest entry. Nothing is
ever overwritten or deleted, so a reader never sees a half-written output, and
replacing an earlier output only means registering a newer one. Looking an output
up takes one directory listing and no Spark job.
"""

from __future__ import annotations

import time
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

from marquee.sources.files import child_names, create_marker

SEPARATOR = "~"


class Entry(NamedTuple):
    registered_at: int
    label: str
    location: str


def new_location(folder: str) -> str:
    """A fresh, never-used folder under ``folder``."""
    return f"{folder.rstrip('/')}/run-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def register(spark: SparkSession, folder: str, location: str, label: str = "") -> None:
    """Record ``location``, which ``new_location`` gave for ``folder``, as the newest complete output there."""
    base, _, run = location.rpartition("/")
    if base != folder.rstrip("/") or SEPARATOR in label or "/" in label:
        raise ValueError(f"{location} with label {label!r} cannot be registered under {folder}")
    name = SEPARATOR.join([f"{time.time_ns():020d}", label, run])
    create_marker(spark, f"{base}/_registry/{name}")


def entries(spark: SparkSession, folder: str) -> list[Entry]:
    """Everything registered under ``folder``, oldest first; empty when nothing is."""
    base = folder.rstrip("/")
    found = (name.split(SEPARATOR) for name in child_names(spark, f"{base}/_registry") if name[0] not in "._")
    return [Entry(int(at), label, f"{base}/{run}") for at, label, run in found]


def latest(spark: SparkSession, folder: str, label: str = "") -> str | None:
    """The newest registered location under ``folder`` with ``label``, or None."""
    return next((e.location for e in reversed(entries(spark, folder)) if e.label == label), None)
