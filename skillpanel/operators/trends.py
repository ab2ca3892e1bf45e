"""How demand for skills changes over the years: where change comes from, and when trends break."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Years that each of two trend lines needs.
LINE_YEARS = 3
# Squared distances below this are rounding errors.
NOTHING = 1e-24


def skill_demand_shift_share(fact: DataFrame) -> DataFrame:
    """Split the change of each skill's share of demand since the year before.

    within: the skill's share changed inside occupations. between: occupations with
    more or less use for it grew. Each occupation's share counts once for its own year
    and once, as the former one, for the next year, so no year is joined to another.
    """
    weights = fact.groupBy("t", "soc6", "s").agg(F.sum(1 / F.col("s_n")).alias("weight"))
    occupations = fact.groupBy("t", "soc6").agg(F.sum(1 / F.col("s_n")).alias("size"))
    every = Window.orderBy("t")  # one row for each year
    years = occupations.groupBy("t").agg(F.sum("size").alias("total")).select(
        "t", "total", F.lag("t").over(every).alias("before"), F.lead("t").over(every).alias("next")
    )

    def for_both_years(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
        """``value`` of each year beside that of the year before: keys, t, prev_t, now, former."""
        none = F.lit(None).cast("double")
        uses = F.array(
            F.struct(F.col("t").alias("t"), F.col("before").alias("prev_t"), F.col(value).alias("now"), none.alias("former")),
            F.struct(F.col("next").alias("t"), F.col("t").alias("prev_t"), none.alias("now"), F.col(value).alias("former")),
        )
        used = rows.select(*keys, F.explode(uses).alias("use")).select(*keys, "use.*").where("t IS NOT NULL AND prev_t IS NOT NULL")
        return used.groupBy(*keys, "t", "prev_t").agg(F.max("now").alias("now"), F.max("former").alias("former"))

    shares = occupations.join(F.broadcast(years), "t").withColumn("e", F.col("size") / F.col("total"))
    employed = for_both_years(shares, ["soc6"], "e").select(
        "soc6", "t", F.coalesce("now", F.lit(0.0)).alias("e_now"), F.coalesce("former", F.lit(0.0)).alias("e_former")
    )
    asked = weights.join(shares, ["t", "soc6"]).withColumn("p", F.col("weight") / F.col("size"))
    # An occupation that one of the years lacks has the other year's shares there.
    both = for_both_years(asked, ["soc6", "s"], "p").join(employed, ["soc6", "t"]).withColumns({
        "p_now": F.when(F.col("e_now") == 0, F.col("former")).otherwise(F.coalesce("now", F.lit(0.0))),
        "p_former": F.when(F.col("e_former") == 0, F.col("now")).otherwise(F.coalesce("former", F.lit(0.0))),
    })
    change = F.col("p_now") * F.col("e_now") - F.col("p_former") * F.col("e_former")
    within = (F.col("p_now") - F.col("p_former")) * (F.col("e_now") + F.col("e_former")) / 2
    between = (F.col("e_now") - F.col("e_former")) * (F.col("p_now") + F.col("p_former")) / 2
    return both.groupBy("t", "s", "prev_t").agg(
        *[F.round(F.sum(x), 12).alias(name) for name, x in (("change", change), ("within", within), ("between", between))]
    )


def _line(years: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For shares in these years: the weights that give a line's slope, and the matrix that gives the distances from it."""
    at = np.column_stack([np.ones(len(years)), years - years.mean()])
    fit = np.linalg.pinv(at)
    return fit[1], np.eye(len(years)) - at @ fit


def skill_trend_breaks(fact: DataFrame) -> DataFrame:
    """The year in which two trend lines of a skill's share of demand fit best, one before it and one from it on.

    Returns s, break_year, slope_before, slope_after and gain, the part of one line's
    squared error that the second line removes. Skills on a single line drop out.
    Only one share for each skill and year leaves the aggregate.
    """
    weights = fact.groupBy("t", "s").agg(F.sum(1 / F.col("s_n")).alias("weight"))
    # A row for each calendar year, at most.
    totals = {r.t: r.total for r in fact.groupBy("t").agg(F.sum(1 / F.col("s_n")).alias("total")).collect()}
    years = np.array(sorted(totals))
    breaks = [int(b) for b in years[LINE_YEARS : len(years) - LINE_YEARS + 1]]
    shares = weights.groupBy("s").agg(F.map_from_entries(F.collect_list(F.struct("t", "weight"))).alias("by_year"))
    series = F.array(*[F.coalesce(F.try_element_at("by_year", F.lit(int(t))), F.lit(0.0)) / totals[t] for t in years])
    schema = "break_year int, slope_before double, slope_after double, gain double"

    @F.pandas_udf(schema)
    def best(given: pd.Series) -> pd.DataFrame:
        y = np.array(given.tolist(), dtype=float).reshape(len(given), len(years))
        one = ((y @ _line(years)[1]) ** 2).sum(axis=1)
        errors, slopes = [], []
        for b in breaks:
            (up, left), (on, right) = _line(years[years < b]), _line(years[years >= b])
            before, after = y[:, years < b], y[:, years >= b]
            errors.append(((before @ left) ** 2).sum(axis=1) + ((after @ right) ** 2).sum(axis=1))
            slopes.append((before @ up, after @ on))
        errors, slopes = np.array(errors), np.array(slopes)
        first = (errors <= errors.min(axis=0) + NOTHING).argmax(axis=0)
        row = np.arange(len(y))
        with np.errstate(invalid="ignore", divide="ignore"):
            gain = np.where(one < NOTHING, np.nan, 1 - errors[first, row] / one)
        found = {"break_year": np.array(breaks)[first], "slope_before": slopes[first, 0, row], "slope_after": slopes[first, 1, row]}
        return pd.DataFrame(found | {"gain": gain})

    if not breaks:
        return shares.select("s", F.from_json(F.lit(None).cast("string"), schema).alias("b")).select("s", "b.*").limit(0)
    found = shares.select("s", best(series).alias("b")).where("NOT isnan(b.gain)")
    return found.select(
        "s", "b.break_year", F.round("b.slope_before", 12).alias("slope_before"),
        F.round("b.slope_after", 12).alias("slope_after"), F.round("b.gain", 9).alias("gain"),
    )
