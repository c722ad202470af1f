"""What a season's observations say of each cell and each scene."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rasterfold.functions.columns import flag_set
from rasterfold.operators.resample import inside_cells, with_targets


def longest_snow(daily: DataFrame) -> DataFrame:
    """Per cell of `daily` (day, y, x, v) its longest spell of snow; of equal ones the earliest.

    A spell goes over days on which the cell was not seen and ends on a day
    without snow. Returns y, x, start_day, end_day, days, melt_day (first day seen
    after the spell) and spells (their number). Cells without snow are left out.
    """
    in_time = Window.partitionBy("y", "x").orderBy("day")
    begins = (F.col("v") == 1) & (F.coalesce(F.lag("v").over(in_time), F.lit(-1)) != 1)
    seen = daily.select("y", "x", "day", "v", begins.alias("begins"), F.lead("day").over(in_time).alias("next_day"))
    seen = seen.withColumn("spell", F.count_if("begins").over(in_time)).where("v = 1")
    spells = seen.groupBy("y", "x", "spell").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.max_by("next_day", "day").alias("melt_day")
    )
    days = F.datediff("end_day", "start_day") + 1
    longest = F.max_by(F.struct("start_day", "end_day", days.alias("days"), "melt_day"), F.struct(days, -F.col("spell")))
    found = spells.groupBy("y", "x").agg(longest.alias("best"), F.count("*").alias("spells"))
    return found.select("y", "x", "best.*", "spells")


def gap_filled_cover(daily: DataFrame) -> DataFrame:
    """Cover on every calendar day of `daily` (day, y, x, v), each cell as on its nearest seen day.

    Of two equally near days the earlier counts. Returns day, seen_cells (seen on
    that very day), snow_cells, nosnow_cells and mean_gap (days to the nearest seen
    day, over all cells ever seen).

    An observation holds for a range of days. It is not repeated for each of them:
    it adds to the day totals where its range starts and takes away where it ends,
    and the gap, a line falling to its day and rising after it, adds its slope and
    height in the same way. Only running sums over the days are left.
    """
    seen = daily.select("y", "x", "v", F.unix_date("day").alias("t")).checkpoint()
    ends = seen.agg(F.min("t").alias("first"), F.max("t").alias("last")).first()
    first, last = (F.lit(ends[k]).cast("int") for k in ("first", "last"))
    in_time = Window.partitionBy("y", "x").orderBy("t")
    before, after, t = F.lag("t").over(in_time), F.lead("t").over(in_time), F.col("t")
    held = seen.select(
        "v",
        "t",
        F.coalesce(before + F.floor((t - before) / 2) + 1, first).cast("int").alias("start"),
        F.coalesce(t + F.floor((after - t) / 2), last).cast("int").alias("end"),
    )

    def step(at, seen_here, sign, slope, height):
        snow, nosnow = (F.when(F.col("v") == k, sign).otherwise(0) for k in (1, -1))
        values = {"d": at, "seen": F.lit(seen_here), "snow": snow, "nosnow": nosnow, "slope": F.lit(slope), "height": height}
        return F.struct(*[c.cast("long").alias(n) for n, c in values.items()])

    steps = F.array(
        step(F.col("start"), 0, 1, -1, t), step(t, 1, 0, 0, F.lit(0)), step(t + 1, 0, 0, 2, -2 * t), step(F.col("end") + 1, 0, -1, -1, t)
    )
    sums = ["seen", "snow", "nosnow", "slope", "height"]
    changes = held.select(F.inline(steps)).groupBy("d").agg(*[F.sum(c).alias(c) for c in sums])
    days = daily.sparkSession.range(1).where(first.isNotNull()).select(F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias("d"))
    so_far = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    total = days.join(changes, "d", "left").na.fill(0, sums).select("d", "seen", *[F.sum(c).over(so_far).alias(c) for c in sums[1:]])
    return total.select(
        F.date_from_unix_date(F.col("d").cast("int")).alias("day"),
        F.col("seen").alias("seen_cells"),
        F.col("snow").alias("snow_cells"),
        F.col("nosnow").alias("nosnow_cells"),
        ((F.col("slope") * F.col("d") + F.col("height")) / (F.col("snow") + F.col("nosnow"))).alias("mean_gap"),
    )


def contradictions(obs: DataFrame, scenes: DataFrame) -> DataFrame:
    """Per scene, how many of its observations the ones directly before and after both contradict.

    `obs` has each certain cell of each scene once, `scenes` path, scene_id, ts and
    rank. Returns path, scene_id, ts, checked (observations with a neighbour on
    both sides), false_snow, false_nosnow and share of the checked (null if none).
    """
    in_time = Window.partitionBy("y", "x").orderBy("rank")
    seen = obs.select("rank", "v", F.lag("v").over(in_time).alias("before"), F.lead("v").over(in_time).alias("after"))
    seen = seen.where("before is not null and after is not null")
    wrong = (F.col("before") == -F.col("v")) & (F.col("after") == -F.col("v"))
    per_scene = seen.groupBy("rank").agg(
        F.count("*").alias("checked"),
        F.count_if(wrong & (F.col("v") == 1)).alias("false_snow"),
        F.count_if(wrong & (F.col("v") == -1)).alias("false_nosnow"),
    )
    share = F.when(F.col("checked") > 0, (F.col("false_snow") + F.col("false_nosnow")) / F.col("checked"))
    return scenes.join(per_scene, "rank", "left").na.fill(0, ["checked", "false_snow", "false_nosnow"]).select(
        "path", "scene_id", "ts", "checked", "false_snow", "false_nosnow", share.alias("share")
    )


def cloud_shares(scenes: DataFrame, pixels: DataFrame, lat_map: DataFrame, lon_map: DataFrame) -> DataFrame:
    """Scenes ranked by the share of their grid cells that cloud, cloud buffer or invalid flags hide.

    `pixels` has each pixel once. A pixel weighs as many cells as it serves, so no
    cell is produced. Snow beats cloud. Scenes off the grid have no share and come
    last; ties go by path.
    """
    hidden = ~flag_set(F.col("idepix_snow_ice")) & (
        flag_set(F.col("idepix_cloud")) | flag_set(F.col("idepix_cloud_buffer")) | flag_set(F.col("idepix_invalid"))
    )
    served = with_targets(pixels.where(hidden).select("scene_id", "row", "col"), lat_map, lon_map)
    cells = (F.col("y_to.hi") - F.col("y_to.lo") + 1).cast("long") * (F.col("x_to.hi") - F.col("x_to.lo") + 1)
    clouded = served.groupBy("scene_id").agg(F.sum(cells).alias("clouded_cells"))
    out = (
        scenes.select("path", "scene_id", "ts")
        .join(inside_cells(lat_map, lon_map).withColumnRenamed("inside_cells", "grid_cells"), "scene_id", "left")
        .join(clouded, "scene_id", "left")
        .na.fill(0, ["grid_cells", "clouded_cells"])
        .withColumn("cloud_share", F.when(F.col("grid_cells") > 0, F.col("clouded_cells") / F.col("grid_cells")))
    )
    best = Window.orderBy(F.col("cloud_share").asc_nulls_last(), "path")
    return out.select(
        "path", "scene_id", "ts", "grid_cells", "clouded_cells", "cloud_share", F.row_number().over(best).cast("int").alias("position")
    )
