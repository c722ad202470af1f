"""Folding resampled scenes into the state raster.

Applying scenes one by one in (ts, path) order, where a certain value
overwrites and unknown keeps the old one, equals taking per cell the value of
the last scene that gave it a certain value. That is one grouped aggregation
(max_by with the ordering struct), which Spark computes partially on the map
side before a single shuffle on (y, x), instead of one pass per scene.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def observations(resampled: DataFrame, scenes: DataFrame) -> DataFrame:
    """Resampled certain cells with their scene's ts and path (and rank when given)."""
    cols = [c for c in ("scene_id", "path", "ts", "rank") if c in scenes.columns]
    return resampled.join(scenes.select(*cols), "scene_id")


def order_struct(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def last_certain(obs: DataFrame, keys=("y", "x"), order=("ts", "path"), value: str = "v") -> DataFrame:
    """Per key, the last observation with a certain (non-zero) value in `order`.

    Returns keys plus the fields of the winning observation (value, ts, scene_id
    when present). Observations with value 0 never win.
    """
    keep = [c for c in (value, "ts", "scene_id") if c in obs.columns]
    ordering = F.when(F.col(value) != 0, order_struct(*order))
    won = F.max_by(F.struct(*[F.col(c) for c in keep]), ordering).alias("_w")
    out = obs.groupBy(*keys).agg(won).where(F.col("_w").isNotNull())
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in keep])


def last_certain_ranked(obs: DataFrame, scenes: DataFrame | None = None, keys=("y", "x")) -> DataFrame:
    """Per key, the certain value of the observation with the highest scene rank.

    The same result as `last_certain` when rank follows (ts, path), computed
    cheaper: rank and value are packed into one BIGINT (rank * 4 + v + 1), so
    the aggregation is a plain max, combined on the map side in a fixed-width
    hash map, instead of a sort-based max_by over structs. With `scenes`
    (rank, ts, scene_id) the winner's ts and scene_id are joined back by rank.
    """
    code = F.col("rank").cast("long") * 4 + (F.col("v") + 1)
    won = obs.where(F.col("v") != 0).groupBy(*keys).agg(F.max(code).alias("_c"))
    out = won.select(
        *keys,
        (F.col("_c").bitwiseAND(F.lit(3)) - 1).cast("tinyint").alias("v"),
        F.shiftright(F.col("_c"), 2).cast("int").alias("rank"),
    )
    if scenes is None:
        return out
    return out.join(scenes.select("rank", "ts", "scene_id"), "rank").drop("rank")


def last_certain_with_count(
    obs: DataFrame, keys=("pixel",), order=("ts",), value: str = "v"
) -> DataFrame:
    """Per key: the value of the last non-zero observation and the number of observations."""
    ordering = F.when(F.col(value) != 0, order_struct(*order))
    out = obs.groupBy(*keys).agg(
        F.max_by(F.col(value), ordering).alias(value),
        F.count("*").alias("n_obs"),
    )
    return out.where(F.col(value).isNotNull())


def overlay(state: DataFrame, new: DataFrame) -> DataFrame:
    """Cells of `state` with v replaced where `new` has a certain value."""
    n = new.select("y", "x", F.col("v").alias("_nv")).where(F.col("_nv") != 0)
    j = state.join(n, ["y", "x"], "left")
    return j.select("y", "x", F.coalesce(F.col("_nv"), F.col("v")).cast("tinyint").alias("v"))


def fold_onto(state: DataFrame, obs: DataFrame) -> DataFrame:
    """New state: every cell of `state`, taking the last certain observation where one exists."""
    last = last_certain_ranked(obs) if "rank" in obs.columns else last_certain(obs)
    return overlay(state, last.select("y", "x", "v"))


def _packed_last(v: str = "v") -> Column:
    """max over rank * 4 + v + 1: the highest-ranked certain value, as one BIGINT."""
    return F.max(F.col("rank").cast("long") * 4 + (F.col(v) + 1))


def _unpack_value(c: Column) -> Column:
    return (c.bitwiseAND(F.lit(3)) - 1).cast("tinyint")


def _last_value(obs: DataFrame) -> Column:
    """Aggregate for the last certain value; packed when scenes carry a (ts, path) rank."""
    if "rank" in obs.columns:
        return _unpack_value(_packed_last())
    return F.max_by(F.col("v"), order_struct("ts", "path")).cast("tinyint")


def last_certain_time(obs: DataFrame) -> DataFrame:
    """Per cell: largest and smallest ts of certain observations and the last value."""
    return obs.where(F.col("v") != 0).groupBy("y", "x").agg(
        F.max("ts").alias("last_ts"),
        _last_value(obs).alias("last_v"),
        F.min("ts").alias("first_ts"),
    )


def observation_counts(obs: DataFrame) -> DataFrame:
    """Per cell: scenes that saw snow, scenes that saw no snow, and the snow share.

    `obs` must hold each (scene, cell) once (resampled from deduplicated pixels).
    """
    c = obs.groupBy("y", "x").agg(
        F.count_if(F.col("v") == 1).alias("snow_n"),
        F.count_if(F.col("v") == -1).alias("nosnow_n"),
    )
    return c.withColumn("snow_share", F.col("snow_n") / (F.col("snow_n") + F.col("nosnow_n")))


def daily_composite(obs: DataFrame) -> DataFrame:
    """Per UTC day and cell: last certain value of that day's scenes and how many gave one."""
    day = F.to_date(F.timestamp_seconds(F.col("ts")))
    d = obs.where(F.col("v") != 0).withColumn("day", day)
    return d.groupBy("day", "y", "x").agg(
        _last_value(obs).alias("v"),
        F.countDistinct("scene_id").alias("n_scenes"),
    )


def snow_days(daily: DataFrame) -> DataFrame:
    """Per cell: days seen snow-covered, days seen snow-free, first and last snow day."""
    snow_day = F.when(F.col("v") == 1, F.col("day"))
    return daily.groupBy("y", "x").agg(
        F.count_if(F.col("v") == 1).alias("snow_days"),
        F.count_if(F.col("v") == -1).alias("nosnow_days"),
        F.min(snow_day).alias("first_snow_day"),
        F.max(snow_day).alias("last_snow_day"),
    )


def observed_cells_per_month(obs: DataFrame, scenes: DataFrame | None = None) -> DataFrame:
    """Per UTC month: exact number of distinct cells with a certain observation.

    With `scenes`, every month holding a scene appears, with 0 cells when none
    of its scenes saw a cell as certain.
    """
    month = F.trunc(F.to_date(F.timestamp_seconds(F.col("ts"))), "month")
    cells = obs.where(F.col("v") != 0).select(month.alias("month"), "y", "x").distinct()
    counts = cells.groupBy("month").agg(F.count("*").alias("cells"))
    if scenes is None:
        return counts
    months = scenes.select(month.alias("month")).distinct()
    return months.join(counts, "month", "left").select(
        "month", F.coalesce(F.col("cells"), F.lit(0)).cast("long").alias("cells")
    )


def cover_timeseries(state: DataFrame, obs: DataFrame, scenes: DataFrame) -> DataFrame:
    """Snow, no-snow and unknown cells of the whole state after each applied scene.

    Only value changes matter: per cell, the certain observations in rank order
    change the value when they differ from the previous one (the state's value
    before the first). Each change moves one cell between two counts, so the
    counts after scene k are the state's histogram plus the running sum of the
    changes up to k. The window is partitioned by cell, so no task sees more
    than one cell's observations.
    """
    o = obs.where(F.col("v") != 0).select("y", "x", "rank", "v")
    first = state.select("y", "x", F.lit(0).alias("rank"), "v")
    seq = o.unionByName(first)
    w = Window.partitionBy("y", "x").orderBy("rank")
    seq = seq.withColumn("prev", F.lag("v").over(w)).where(
        (F.col("rank") > 0) & (F.col("prev") != F.col("v"))
    )
    deltas = seq.select(
        "rank",
        ((F.col("v") == 1).cast("long") - (F.col("prev") == 1).cast("long")).alias("d_snow"),
        ((F.col("v") == -1).cast("long") - (F.col("prev") == -1).cast("long")).alias("d_nosnow"),
        ((F.col("v") == 0).cast("long") - (F.col("prev") == 0).cast("long")).alias("d_unknown"),
    ).groupBy("rank").agg(
        F.sum("d_snow").alias("d_snow"), F.sum("d_nosnow").alias("d_nosnow"), F.sum("d_unknown").alias("d_unknown")
    )
    base = state.agg(
        F.lit(0).alias("rank"),
        F.lit(None).cast("string").alias("scene_id"),
        F.lit(None).cast("double").alias("ts"),
        F.count_if(F.col("v") == 1).alias("d_snow"),
        F.count_if(F.col("v") == -1).alias("d_nosnow"),
        F.count_if(F.col("v") == 0).alias("d_unknown"),
    )
    per_scene = scenes.select("rank", "scene_id", "ts").join(deltas, "rank", "left").na.fill(
        0, ["d_snow", "d_nosnow", "d_unknown"]
    )
    # The state's own histogram enters as rank 0, so a running sum gives the counts.
    run = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = base.unionByName(per_scene).select(
        "rank",
        "scene_id",
        "ts",
        F.sum("d_snow").over(run).alias("snow_cells"),
        F.sum("d_nosnow").over(run).alias("nosnow_cells"),
        F.sum("d_unknown").over(run).alias("unknown_cells"),
    )
    return cum.where(F.col("rank") > 0)


def state_change(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells whose value differs between two states, with the kind of change."""
    j = old.select("y", "x", F.col("v").alias("old_v")).join(
        new.select("y", "x", F.col("v").alias("new_v")), ["y", "x"]
    )
    j = j.where(F.col("old_v") != F.col("new_v"))
    kind = (
        F.when(F.col("new_v") == 1, F.lit("gained"))
        .when((F.col("old_v") == 1) & (F.col("new_v") == -1), F.lit("lost"))
        .when(F.col("old_v") == 0, F.lit("resolved"))
        .otherwise(F.lit("other"))
    )
    return j.select("y", "x", "old_v", "new_v", kind.alias("kind"))
