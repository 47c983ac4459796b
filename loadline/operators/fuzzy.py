"""Fuzzy matching of names by Levenshtein distance without comparing all pairs.

Candidate pairs come from an equi-join on name segments: split every
reference name of length L into ``max_distance + 2`` consecutive segments.
If two names are within ``max_distance`` edits, at least two segments occur
unchanged in the other name, shifted by at most ``max_distance`` positions
(the pigeonhole argument of partition-based similarity joins). So one segment
can be spared: each reference name is indexed by all but its most common one, and
a first name that a tenth of all people share brings no candidates. Each probe
name therefore emits its substrings at those few positions for every length
within reach, and the join key (length, segment number, text) finds every
candidate. Spark's built-in ``levenshtein`` then checks each candidate.

The match is exact: no pair within the distance is missed, and a probe name
emits at most (2d + 1)^2 (d + 2) keys.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def normalise_name(text: str | None) -> str | None:
    """Unicode NFC, lower case, trimmed, inner white space runs made one space."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


@pandas_udf(T.StringType())
def normalised_name(names: pd.Series) -> pd.Series:
    return names.map(normalise_name, na_action="ignore")


def _segment_bounds(length: Column, i: Column, parts: int) -> tuple[Column, Column]:
    """(start, size) of segment ``i`` of a name of ``length`` split into ``parts``.

    The first ``parts - length % parts`` segments have ``length // parts``
    characters, the rest one more. Start is 0-based.
    """
    base = F.floor(length / parts).cast("int")
    short = F.lit(parts) - (length % parts)
    size = base + F.when(i >= short, 1).otherwise(0)
    start = i * base + F.greatest(i - short, F.lit(0))
    return start, size


SPARED = 1


def segment_keys(names: DataFrame, name: str, max_distance: int) -> DataFrame:
    """Index side: the rarest segments of each name with its length, their number and text."""
    parts = max_distance + 1 + SPARED
    length = F.length(F.col(name))
    rows = names.select(
        name, length.alias("len"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("seg")
    )
    start, size = _segment_bounds(F.col("len"), F.col("seg"), parts)
    rows = rows.select(name, "len", "seg", F.substring(F.col(name), start + 1, size).alias("text"))
    common = rows.groupBy("len", "seg", "text").count()
    counted = rows.join(common, ["len", "seg", "text"]).groupBy(name, "len").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("count", "seg", "text"))), 1, max_distance + 1).alias("rarest")
    )
    return counted.select(name, "len", F.explode("rarest").alias("_key")).select(name, "len", "_key.seg", "_key.text")


def probe_keys(names: DataFrame, name: str, max_distance: int) -> DataFrame:
    """Probe side: substrings of each name that can match a segment of a name
    whose length is within ``max_distance``."""
    parts = max_distance + 1 + SPARED
    d = max_distance
    length = F.length(F.col(name))
    rows = names.select(
        name, length.alias("plen"),
        F.explode(F.sequence(F.greatest(length - d, F.lit(0)), length + d)).alias("len"),
    ).select(
        name, "plen", "len",
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("seg"),
    ).select(
        name, "plen", "len", "seg", F.explode(F.sequence(F.lit(-d), F.lit(d))).alias("shift"),
    )
    start, size = _segment_bounds(F.col("len"), F.col("seg"), parts)
    pos = start + F.col("shift")
    return rows.where((pos >= 0) & (pos + size <= F.col("plen"))).select(
        name, "len", "seg", F.substring(F.col(name), pos + 1, size).alias("text")
    ).distinct()


def near_names(probes: DataFrame, probe: str, reference: DataFrame, ref: str,
               max_distance: int = 2) -> DataFrame:
    """All (probe, ref, distance) pairs of distinct names within ``max_distance`` edits."""
    p = probe_keys(probes.select(probe).where(F.col(probe).isNotNull()).distinct(), probe,
                   max_distance)
    r = segment_keys(reference.select(ref).where(F.col(ref).isNotNull()).distinct(), ref,
                     max_distance)
    pairs = p.join(r, ["len", "seg", "text"]).select(probe, ref).distinct()
    dist = F.levenshtein(F.col(probe), F.col(ref), max_distance)
    return pairs.select(probe, ref, dist.alias("distance")).where(F.col("distance") >= 0)
