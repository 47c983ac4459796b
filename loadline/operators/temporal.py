"""Point-in-time operators over entity event histories.

Trailing features look strictly before an anchor and labels strictly after
it. Both are differences of running totals over one ordering of a union of history, anchor
and event rows, so one shuffle and one sort serve every feature and the label.

Skew: a single entity may hold a large share of all rows (a pool player who
appears in every team). Windows are therefore never partitioned by the entity
alone. Bounded look-back and look-ahead partition by (entity, time bucket) and
copy into each bucket the few rows of its neighbours that they can reach. The unbounded "previous / next row" is looked
up in its bucket, then in a small table with one row per bucket. The k-th row before or after is found by a
two-level running count (within a bucket, plus the totals of earlier buckets)
followed by an equi-join on (entity, position), which has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadline.context import DAY_US
from loadline.functions.columns import from_micros, micros
from loadline.operators.trail import Trail

DEFAULT_BUCKET_DAYS = 120
#: Rows whose windows are looked up together.
ROWS_AT_ONCE = 1 << 16


def _bucket_width(bucket_days: int, *reaches: int) -> int:
    days = max([bucket_days, 1, *reaches])
    return days * DAY_US


def _null_of(schema: T.StructType) -> Column:
    return F.lit(None).cast(schema)


def trailing_features(
    history: DataFrame,
    *,
    entity: str,
    time: str,
    value: str | None = None,
    anchors: DataFrame | None = None,
    anchor_time: str | None = None,
    events: DataFrame | None = None,
    event_time: str | None = None,
    workload_days: Sequence[int] = (7, 14, 30),
    congestion_days: int | None = 30,
    count_days: Sequence[int] = (),
    horizon_days: int | None = None,
    label: str = "injured_next_7d",
    label_kind: str = "flag",
    coincides: str | None = None,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Trailing workload, congestion and counts at anchors, and a look-ahead label.

    history: rows of ``entity`` at ``time`` carrying ``value`` (e.g. minutes).
    anchors: rows to compute features for; ``None`` means every history row is
        an anchor. Anchors with a NULL entity or time get NULL features.
    events: rows of ``entity`` at ``event_time`` (e.g. injury starts) for the label.

    Output columns, added to the anchor's own columns:
      workload_{N}d   sum of non-NULL ``value`` of history in [t - N days, t), 0.0 when none
      congestion_index mean of consecutive history gaps, each floored to whole days,
                      between history times inside [t - C days, t); NULL under two times
      match_count_{N}d number of history rows in [t - N days, t)
      ``label``        1 if an event lies in (t, t + H days], else 0; with
                      ``label_kind='count'`` the number of such events
      ``coincides``    with a label and if named: whether an event lies exactly at t
    Rows tied with the anchor instant are never part of its features.

    The cost is linear in the rows: each is shuffled and sorted once, and a window's total is the
    difference of two running totals. Whole-number values are totalled exactly; fractional ones to the
    precision of doubles.
    """
    anchor_time = anchor_time or time
    event_time = event_time or time
    windows = sorted({*workload_days, *(count_days or ()), *([congestion_days] if congestion_days else [])})
    reach_back = max([0, *windows])
    with_label = events is not None and bool(horizon_days)
    reach_ahead = horizon_days if with_label else 0
    bw = _bucket_width(bucket_days, reach_back, reach_ahead)

    hist = history.where(F.col(entity).isNotNull() & F.col(time).isNotNull())
    whole = value is None or isinstance(history.schema[value].dataType, T.IntegralType)
    number = "bigint" if whole else "double"
    val = F.coalesce(F.col(value).cast(number), F.lit(0).cast(number)) if value else F.lit(0).cast(number)

    source = history if anchors is None else anchors
    anchor_cols = source.columns

    def kind(df: DataFrame, key: str, at: Column, *, is_history: bool, is_anchor: bool, stays: int) -> DataFrame:
        """Rows at ``at``, copied into the next time bucket if anchors there are within ``stays`` days."""
        home = ((at - F.pmod(at, F.lit(bw))) / F.lit(bw)).cast("long")
        late = F.pmod(at, F.lit(bw)) >= F.lit(bw - stays * DAY_US)
        shift = F.explode(F.when(late, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))) if stays else F.lit(0)
        first = F.col("_shift") == 0
        return df.select("*", shift.alias("_shift")).select(
            F.col(key).alias("_e"),
            (home + F.col("_shift")).alias("_b"),
            at.alias("_t"),
            F.lit(is_history).alias("_h"),
            (F.lit(is_anchor) & first).alias("_a"),
            (val if is_history else F.lit(0).cast(number)).alias("_v"),
            *[
                (F.when(first, F.col(c)) if is_anchor else F.lit(None).cast(source.schema[c].dataType)).alias(f"_{i}")
                for i, c in enumerate(anchor_cols)
            ],
        )

    loose = None
    rows = kind(hist, entity, micros(time), is_history=True, is_anchor=anchors is None, stays=reach_back)
    if anchors is not None:
        valid = F.col(entity).isNotNull() & F.col(anchor_time).isNotNull()
        rows = rows.unionByName(
            kind(anchors.where(valid), entity, micros(anchor_time), is_history=False, is_anchor=True, stays=0)
        )
        loose = anchors.where(~valid)
    if with_label:
        known = events.where(F.col(entity).isNotNull() & F.col(event_time).isNotNull())
        # An event stands at the first instant that sees it ahead.
        seen_from = micros(event_time) - F.lit(reach_ahead * DAY_US)
        rows = rows.unionByName(kind(known, entity, seen_from, is_history=False, is_anchor=False, stays=reach_ahead))

    feats: dict[str, T.DataType] = {f"workload_{n}d": T.DoubleType() for n in workload_days}
    if congestion_days:
        feats["congestion_index"] = T.DoubleType()
    feats |= {f"match_count_{n}d": T.IntegerType() for n in count_days or ()}
    if with_label:
        feats[label] = T.LongType() if label_kind == "count" else T.IntegerType()
        if coincides:
            feats[coincides] = T.BooleanType()
    names = [*anchor_cols, *feats]
    shape = T.StructType(
        [T.StructField(c, source.schema[c].dataType) for c in anchor_cols] + [T.StructField(c, t) for c, t in feats.items()]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trail = Trail(bw, reach_back * DAY_US, reach_ahead * DAY_US)
        for whole_batch in batches:
            for start in range(0, whole_batch.num_rows, ROWS_AT_ONCE):
                b = whole_batch.slice(start, ROWS_AT_ONCE)
                at = trail.add(b)
                found: list[pa.Array] = [pa.array(trail.total(at, n * DAY_US), pa.float64()) for n in workload_days]
                if congestion_days:
                    found.append(trail.mean_gap(at, congestion_days * DAY_US))
                found += [pa.array(trail.count(at, n * DAY_US), pa.int32()) for n in count_days or ()]
                if with_label:
                    ahead = trail.coming(at)
                    found.append(pa.array(ahead) if label_kind == "count" else pa.array(ahead > 0).cast(pa.int32()))
                    if coincides:
                        found.append(pa.array(trail.present(at)))
                own = b.filter(b.column(4)).columns[6:]
                yield pa.RecordBatch.from_arrays([*own, *found], names=names)

    # Events come first among rows of one instant, as anchors at that instant see them.
    ordered = rows.repartition("_e", "_b").sortWithinPartitions("_e", "_b", "_t", F.col("_h") | F.col("_a"))
    out = ordered.mapInArrow(run, shape)
    if loose is not None:
        nulls = [F.lit(None).cast(t).alias(nm) for nm, t in feats.items()]
        out = out.unionByName(loose.select(*anchor_cols, *nulls))
    return out


def totals_in_force(
    anchors: DataFrame,
    amounts: DataFrame,
    *,
    entity: str,
    anchor_time: str,
    names: Sequence[str],
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Totals of the amounts that are in force at each anchor.

    ``amounts`` has ``entity``, ``name``, ``after_us``, ``until_us`` and ``amount``: the amount counts in the column
    ``name`` of every anchor of its entity with after < time <= until, both in microseconds. Adds one double
    column per name to the anchors, 0.0 where nothing is in force or where entity or time is NULL.

    An amount enters a running total after its start and leaves it after its end, once in
    each time bucket that it touches, so the cost is linear in the rows while spans stay within a few buckets.
    """
    bw = F.lit(bucket_days * DAY_US)
    columns = anchors.columns
    row_type = anchors.select(F.struct(*columns).alias("r")).schema["r"].dataType
    at = micros(anchor_time)
    probes = anchors.select(
        F.col(entity).alias("_e"), F.floor(at / bw).alias("_b"), at.alias("_t"), F.lit(None).cast("string").alias("_n"),
        F.lit(0.0).alias("_v"), F.lit(True).alias("_a"), F.struct(*columns).alias("_row"),
    )
    spans = amounts.where(F.col(entity).isNotNull() & (F.col("after_us") < F.col("until_us")))
    buckets = F.sequence(F.floor(F.col("after_us") / bw), F.floor(F.col("until_us") / bw))
    change = F.explode(F.array(
        F.struct(F.col("after_us").alias("t"), F.col("amount").cast("double").alias("v")),
        F.struct(F.col("until_us").alias("t"), (-F.col("amount")).cast("double").alias("v")),
    ))
    changes = (
        spans.select(entity, "name", "after_us", "until_us", "amount", F.explode(buckets).alias("_b"))
        .select(F.col(entity).alias("_e"), "_b", F.col("name").alias("_n"), change.alias("c"))
        .select("_e", "_b", F.col("c.t").alias("_t"), "_n", F.col("c.v").alias("_v"), F.lit(False).alias("_a"),
                _null_of(row_type).alias("_row"))
    )
    earlier = Window.partitionBy("_e", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    totals = {n: F.coalesce(F.sum(F.when(F.col("_n") == n, F.col("_v"))).over(earlier), F.lit(0.0)) for n in names}
    out = probes.unionByName(changes).select("_a", "_row", *[t.alias(n) for n, t in totals.items()]).where("_a")
    return out.select(*[F.col("_row")[c].alias(c) for c in columns], *names)


def running_position(
    df: DataFrame,
    *,
    entity: str,
    time: str,
    order: Sequence[str | Column],
    counted: Column | None = None,
    name: str = "_pos",
    counters: dict[str, Column] | None = None,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Running count of ``counted`` rows per entity, in ``order`` (which starts with ``time``).

    Each row gets the number of counted rows at or before it (column ``name``;
    ``counters`` maps further output names to their own flags). Computed without
    a window over a whole entity: within (entity, time bucket), plus the totals
    of the entity's earlier buckets from a small per-bucket table.
    ``time`` must be a non-NULL timestamp column.
    """
    bw = bucket_days * DAY_US
    flags = dict(counters or {})
    if not flags:
        flags[name] = counted if counted is not None else F.lit(True)
    tmp = {out: f"_cnt{i}" for i, out in enumerate(flags)}
    x = df.withColumn("_bk", F.floor(micros(time) / F.lit(bw)))
    for out, flag in flags.items():
        x = x.withColumn(tmp[out], flag.cast("int"))
    w_local = (
        Window.partitionBy(entity, "_bk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = x
    for out in flags:
        local = local.withColumn(f"{tmp[out]}_l", F.sum(tmp[out]).over(w_local))
    totals = x.groupBy(entity, "_bk").agg(*[F.sum(tmp[o]).alias(f"{tmp[o]}_n") for o in flags])
    w_prev = Window.partitionBy(entity).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        entity, "_bk",
        *[F.coalesce(F.sum(f"{tmp[o]}_n").over(w_prev), F.lit(0)).alias(f"{tmp[o]}_o") for o in flags],
    )
    out_df = local.join(offsets, [entity, "_bk"], "inner")
    for out in flags:
        out_df = out_df.withColumn(out, (F.col(f"{tmp[out]}_l") + F.col(f"{tmp[out]}_o")).cast("long"))
    drop = ["_bk"] + [c for o in flags for c in (tmp[o], f"{tmp[o]}_l", f"{tmp[o]}_o")]
    return out_df.drop(*drop)


def _from_other_buckets(buckets: DataFrame, entity: str, *, forward: bool = False) -> DataFrame:
    """For each (entity, ``_bk``) of ``buckets`` its ``_head`` in the nearest earlier (or later) bucket that has one, as ``_far``.

    There may be several rows per bucket, of which one has a head. The table has few rows, so a window may span an entity.
    """
    place = (-F.col("_bk") if forward else F.col("_bk")).alias("_place")
    before = Window.partitionBy("_fe").orderBy("_place").rangeBetween(Window.unboundedPreceding, -1)
    return (
        buckets.select(F.col(entity).alias("_fe"), F.col("_bk").alias("_fb"), "_head", "_asks", place)
        .withColumn("_far", F.last("_head", ignorenulls=True).over(before))
        .where("_asks").select("_fe", "_fb", "_far")
    )


def _nearest(u: DataFrame, *, forward: bool, probe_first: bool, bucket_days: int) -> DataFrame:
    """Probes (``_side`` 0) of :func:`asof_match` with the nearest target as ``_m``, NULL if there is none.

    Rows are shuffled once: a probe takes the last target seen in its time bucket, or else
    that of the nearest bucket with a target.
    """
    x = u.withColumn("_bk", F.floor(micros("_ts") / F.lit(bucket_days * DAY_US)))
    side = F.col("_side") if probe_first else -F.col("_side")
    order = [F.col("_ts"), side, F.col("_tb")]
    seen = (
        Window.partitionBy("_e", "_bk")
        .orderBy(*[o.desc() if forward else o.asc() for o in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    near = x.withColumn("_near", F.last("_m", ignorenulls=True).over(seen)).where(F.col("_side") == 0)
    target = F.struct("_ts", "_tb", "_m")
    heads = x.where(F.col("_side") == 1).groupBy("_e", "_bk").agg((F.min(target) if forward else F.max(target)).alias("_h"))
    heads = heads.select("_e", "_bk", F.col("_h._m").alias("_head"), F.lit(False).alias("_asks"))
    asking = x.where(F.col("_side") == 0).select("_e", "_bk").distinct()
    asking = asking.select("_e", "_bk", F.lit(None).cast(heads.schema["_head"].dataType).alias("_head"), F.lit(True).alias("_asks"))
    far = _from_other_buckets(heads.unionByName(asking), "_e", forward=forward)
    joined = near.join(far, (near["_e"] == far["_fe"]) & (near["_bk"] == far["_fb"]), "left")
    return joined.select("_p", F.coalesce("_near", "_far").alias("_m"))


def asof_match(
    probes: DataFrame,
    targets: DataFrame,
    *,
    entity: str,
    probe_time: str,
    target_time: str,
    target_tiebreak: str,
    target_cols: Sequence[str],
    ks: Sequence[int] = (1,),
    direction: str = "backward",
    inclusive: bool = False,
    keep_all: bool = False,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """The k-th nearest target row before (or after) each probe of the same entity.

    backward: targets ordered by (time, tiebreak); the 1st is the latest with
    time < probe time (``inclusive``: <=). forward: the 1st is the earliest with
    time > probe time (``inclusive``: >=), ties to the smaller tiebreak.
    Returns each probe row once per k that exists, with ``k`` and the target
    columns prefixed ``m_``; with ``keep_all`` also where it doesn't exist, with NULLs.
    Probes with a NULL entity or time get no rows.
    Exact for any history length.
    """
    pcols = probes.columns
    p = probes.where(F.col(entity).isNotNull() & F.col(probe_time).isNotNull())
    tgt = targets.where(F.col(entity).isNotNull() & F.col(target_time).isNotNull())
    probe_type = p.select(F.struct(*pcols).alias("s")).schema["s"].dataType
    target_type = tgt.select(F.struct(*target_cols).alias("s")).schema["s"].dataType
    u = p.select(
        F.col(entity).alias("_e"),
        F.col(probe_time).alias("_ts"),
        F.lit(None).cast("long").alias("_tb"),
        F.lit(0).alias("_side"),
        F.struct(*pcols).alias("_p"),
        F.lit(None).cast(target_type).alias("_m"),
    ).unionByName(
        tgt.select(
            F.col(entity).alias("_e"),
            F.col(target_time).alias("_ts"),
            F.col(target_tiebreak).cast("long").alias("_tb"),
            F.lit(1).alias("_side"),
            F.lit(None).cast(probe_type).alias("_p"),
            F.struct(*target_cols).alias("_m"),
        )
    )
    forward = direction == "forward"
    if tuple(ks) == (1,):
        found = _nearest(u, forward=forward, probe_first=inclusive if forward else not inclusive, bucket_days=bucket_days)
        return (found if keep_all else found.where(F.col("_m").isNotNull())).select(
            *[F.col("_p")[cname].alias(cname) for cname in pcols],
            F.lit(1).alias("k"),
            *[F.col("_m")[cname].alias(f"m_{cname}") for cname in target_cols],
        )
    # On tied instants the probe is placed before the targets when it must not see them
    # (backward, strict) or must see them as "next" (forward, inclusive).
    probe_first = inclusive if forward else not inclusive
    side_order = F.col("_side") if probe_first else -F.col("_side")
    pos = running_position(
        u, entity="_e", time="_ts", order=[F.col("_ts"), side_order, F.col("_tb")],
        counted=F.col("_side") == 1, bucket_days=bucket_days,
    )
    kk = F.explode(F.array(*[F.lit(int(k)) for k in ks]))
    probes_k = pos.where(F.col("_side") == 0).select("_e", "_p", "_pos", kk.alias("k"))
    if forward:
        probes_k = probes_k.withColumn("_want", F.col("_pos") + F.col("k"))
    else:
        probes_k = probes_k.withColumn("_want", F.col("_pos") - F.col("k") + 1)
    ranked = pos.where(F.col("_side") == 1).select(
        F.col("_e").alias("_te"), F.col("_pos").alias("_rank"), "_m"
    )
    joined = probes_k.join(
        ranked, (probes_k["_e"] == ranked["_te"]) & (probes_k["_want"] == ranked["_rank"]),
        "left" if keep_all else "inner",
    )
    return joined.select(
        *[F.col("_p")[cname].alias(cname) for cname in pcols],
        F.col("k").cast("int").alias("k"),
        *[F.col("_m")[cname].alias(f"m_{cname}") for cname in target_cols],
    )


def previous_row(
    df: DataFrame,
    *,
    entity: str,
    time: str,
    tiebreak: str,
    cols: Sequence[str],
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Attach the entity's previous row (by time, then tiebreak) as ``prev_<col>``.

    Rows with a NULL entity or time, and each entity's first row, get NULLs.
    """
    valid = df.where(F.col(entity).isNotNull() & F.col(time).isNotNull())
    rest = df.where(F.col(entity).isNull() | F.col(time).isNull())
    x = valid.withColumn("_bk", F.floor(micros(time) / F.lit(bucket_days * DAY_US)))
    own = F.struct(*cols)
    in_order = Window.partitionBy(entity, "_bk").orderBy(time, tiebreak)
    near = x.withColumn("_near", F.lag(own).over(in_order))
    heads = x.groupBy(entity, "_bk").agg(F.max(F.struct(F.col(time).alias("t"), F.col(tiebreak).alias("b"), own.alias("own"))).alias("_h"))
    far = _from_other_buckets(heads.select(entity, "_bk", F.col("_h.own").alias("_head"), F.lit(True).alias("_asks")), entity)
    found = F.coalesce("_near", "_far")
    joined = near.join(far, (near[entity] == far["_fe"]) & (near["_bk"] == far["_fb"]), "left").select(
        *df.columns, *[found[cn].alias(f"prev_{cn}") for cn in cols]
    )
    nulls = [F.lit(None).cast(df.schema[cn].dataType).alias(f"prev_{cn}") for cn in cols]
    return joined.unionByName(rest.select(*df.columns, *nulls))


__all__ = [
    "DEFAULT_BUCKET_DAYS",
    "asof_match",
    "from_micros",
    "previous_row",
    "running_position",
    "totals_in_force",
    "trailing_features",
]
