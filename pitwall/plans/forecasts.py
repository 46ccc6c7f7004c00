"""Chances of a podium, forecast before the race."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.config import DEFAULT_PARAMS, Params
from pitwall.functions import to_int
from pitwall.plans.clean import clean_drivers
from pitwall.plans.model import old_enough, recent_seasons, selected_races
from pitwall.session import stored
from pitwall.sources import Tables

#: Podiums so far are judged as if this many more starts had gone by PRIOR_SHARE.
PRIOR_STARTS = 10.0
PRIOR_SHARE = 0.15
#: What is known of an entry before the start: columns whose earlier podiums are counted, and over how many days.
HISTORIES = (
    ("driverId", None),
    ("driverId", 365),
    ("constructorId", None),
    ("constructorId", 365),
    ("grid", None),
)


def _starts(t: Tables, p: Params) -> DataFrame:
    """Each result once, with its grid place, its day and whether it was a podium."""
    # A race without a readable date counts as run on the first day of its season.
    date = F.coalesce(F.try_to_date("date", "yyyy-MM-dd"), F.make_date("year", F.lit(1), F.lit(1)))
    day = F.unix_date(date).alias("day")
    races = selected_races(t, p).select("raceId", "year").join(t.races.select("raceId", day), "raceId")
    born = clean_drivers(t.drivers).select("driverId", "birth_year")
    podium = F.coalesce(to_int("position").between(1, p.podium_max), F.lit(False))
    rows = t.results.select(
        "resultId", "raceId", "driverId", "constructorId", F.coalesce("grid", F.lit(0)).alias("grid"), podium.alias("podium"),
    )
    rows = rows.join(races, "raceId").join(born, "driverId", "left")
    rows = rows.where(old_enough(F.col("year"), F.col("birth_year"), p.min_age)).drop("birth_year")
    return rows.dropDuplicates(["resultId"])


def _history(starts: DataFrame, key: str, days: int | None, name: str) -> DataFrame:
    """Log-odds of a podium by the key's races before each day: key, day, `name`.

    Starts are summed per key and day first, so that a window holds one row a
    day, however many starts a key has.
    """
    per_day = starts.groupBy(key, "day").agg(F.count("*").alias("starts"), F.count_if("podium").alias("podiums"))
    first = Window.unboundedPreceding if days is None else -days
    before = Window.partitionBy(key).orderBy("day").rangeBetween(first, -1)
    podiums, all_starts = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("podiums", "starts"))
    share = (podiums + PRIOR_STARTS * PRIOR_SHARE) / (all_starts + PRIOR_STARTS)
    return per_day.select(key, "day", F.ln(share / (1 - share)).alias(name))


def podium_forecast(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The chance of a podium for every entry of the recent seasons.

    A logistic regression weighs how often the driver, the constructor and the
    grid place led to podiums on earlier days, how many start, and how strong they
    are. It learns from the selected seasons
    before the recent ones; `chance` is null if there are none. Nothing of a
    race itself but its entries and grid enters its forecast.
    """
    starts = stored(_starts(t, p), "starts")
    names = [f"history_{i}" for i in range(len(HISTORIES))]
    known = starts
    for name, (key, days) in zip(names, HISTORIES, strict=True):
        known = known.join(_history(starts, key, days, name), [key, "day"])
    # Three of few starters reach the podium more easily than three of many, and among weak rivals.
    field = known.groupBy("raceId").agg(
        F.ln(F.lit(p.podium_max) / F.count("*")).alias("places"), F.avg(names[0]).alias("rivals")
    )
    known = stored(known.join(field, "raceId"), "starts_with_history")
    names += ["places", "rivals"]
    recent = F.broadcast(recent_seasons(t, p))  # at most `recent_seasons` rows
    earlier = known.join(recent, "year", "left_anti").withColumn("label", F.col("podium").cast("double"))
    chance = F.lit(None).cast("double")
    if not earlier.isEmpty():
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(earlier)
        model = LogisticRegression(family="binomial", regParam=1e-4).fit(vectors.select("label", "features"))
        weighted = [F.lit(float(w)) * F.col(name) for w, name in zip(model.coefficients, names, strict=True)]
        odds = reduce(lambda a, b: a + b, weighted, F.lit(float(model.intercept)))
        # Sums of a distributed fit differ in their last digits from run to run.
        chance = F.round(1 / (1 + F.exp(-odds)), 6)
    return known.join(recent, "year", "left_semi").select(
        "resultId", "raceId", "year", "driverId", "podium", chance.alias("chance")
    )


def podium_forecast_error(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """How far the podium forecasts of each recent season were off.

    `error` is the mean squared difference between chance and outcome, and
    `constant_error` that of always forecasting the share of podiums among the
    results that the model learned from.
    """
    forecasts = podium_forecast(t, p)
    starts = _starts(t, p).join(F.broadcast(recent_seasons(t, p)), "year", "left_anti")
    share = starts.agg(F.avg(F.col("podium").cast("double"))).first()[0]
    outcome = F.col("podium").cast("double")
    return forecasts.groupBy("year").agg(
        F.count("*").alias("results"),
        F.avg(F.pow(F.col("chance") - outcome, F.lit(2.0))).alias("error"),
        F.avg(F.pow(F.lit(share).cast("double") - outcome, F.lit(2.0))).alias("constant_error"),
    )
