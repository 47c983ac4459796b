"""Keeping one row per key.

"Latest wins" is a max over a struct whose leading fields are the ordering
keys. By default it runs as a partial aggregate before the shuffle, so a key repeated
many times (replayed batches, a hot entity) is combined map-side instead of
landing in one task as a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.functions.columns import status_rank


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    smallest: bool = False,
    few_copies: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or smallest) ``order`` tuple.

    Rows whose order tuple ties completely are copies of one another for this
    purpose; one of them is kept.

    With ``few_copies`` rows are shuffled before they are combined. Where few rows share a key, combining them first
    removes next to nothing, but sorts all rows of each input file in memory.
    """
    # Each column is shuffled once: as a key, as part of the order, or with the rest of the row.
    places = {k: F.col(k) for k in keys}
    places |= {o: F.col(f"_s._o{i}") for i, o in enumerate(order) if isinstance(o, str) and o not in places}
    rest = [c for c in df.columns if c not in places]
    places |= {c: F.col(f"_s.{c}") for c in rest}
    ordered = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    keyed = df.select(*keys, F.struct(*ordered, *rest).alias("_s"))
    if few_copies:
        keyed = keyed.repartition(*keys)
    agg = F.min("_s") if smallest else F.max("_s")
    return keyed.groupBy(*keys).agg(agg.alias("_s")).select(*[places[c].alias(c) for c in df.columns])


def current_fixtures(fixtures: DataFrame) -> DataFrame:
    """Current version of each match: greatest updated_at, then the later status."""
    return latest_per_key(fixtures, ["match_id"], ["updated_at", status_rank("status")])
