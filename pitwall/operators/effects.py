"""Two crossed groups of effects, fitted by penalised least squares.

Every observation belongs to one unit (a driver) and one setting (a car), and
its value is modelled as base + unit effect + setting effect. `crossed_effects`
finds the values that minimise the sum of squared errors plus `penalty` times
the sum of squared effects; the base is free.

Given the base and the setting effects, the best unit effects follow in closed
form, so units are eliminated and only a linear system over the settings is
left. Conjugate gradients solve it: every step multiplies the system by a vector
with two joins and two groupings of the cells (counts per unit and setting).
Cells, vectors and products stay distributed tables. Spark's driver holds a few
scalars and the base.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import stored


def _unit_sums(cells: DataFrame, vector: DataFrame, unit: str, setting: Sequence[str]) -> DataFrame:
    """Per unit, the sum of a vector over its observations."""
    joined = cells.join(vector, list(setting))
    return joined.groupBy(unit).agg(F.sum(F.col("n") * F.col("v")).alias("g"))


def _product(
    cells: DataFrame, units: DataFrame, state: DataFrame, base: float, unit: str, setting: Sequence[str], penalty: float
) -> DataFrame:
    """The reduced system times the direction (`base`, `state.p`): one value q per setting."""
    direction = state.select(*setting, F.col("p").alias("v"))
    sums = _unit_sums(cells, direction, unit, setting).join(units, unit)
    effect = -(F.col("unit_n") * F.lit(base) + F.col("g")) / (F.col("unit_n") + F.lit(penalty))
    answers = cells.join(sums.select(unit, effect.alias("e")), unit)
    through_units = answers.groupBy(*setting).agg(F.sum(F.col("n") * F.col("e")).alias("through"))
    q = F.col("through") + F.col("n") * (F.lit(base) + F.col("p")) + F.lit(penalty) * F.col("p")
    return state.join(through_units, list(setting)).withColumn("q", q).drop("through")


def crossed_effects(
    observations: DataFrame,
    unit: str,
    setting: Sequence[str],
    value: str,
    penalty: float,
    tolerance: float = 1e-6,
) -> DataFrame:
    """One row per unit: `unit`, `observations` (their number) and `rating`
    (base plus the unit's effect, the value expected in an average setting).

    Observations without a value, a unit or a setting are left out. `penalty`
    must be above 0. Steps end when the residual has shrunk by `tolerance`.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be above 0")
    known = observations.dropna(subset=[unit, *setting, value])
    cells = stored(
        known.groupBy(unit, *setting).agg(
            F.count(F.lit(1)).cast("double").alias("n"), F.sum(value).cast("double").alias("total")
        ),
        "effect_cells",
    )
    lam = F.lit(float(penalty))
    units = stored(
        cells.groupBy(unit).agg(F.sum("n").alias("unit_n"), F.sum("total").alias("unit_total")), "effect_units"
    )
    # The right side, and the system's diagonal to scale the steps with.
    share = cells.join(units, unit)
    state = share.groupBy(*setting).agg(
        F.sum("n").alias("n"),
        F.sum(F.col("total") - F.col("n") * F.col("unit_total") / (F.col("unit_n") + lam)).alias("r"),
        (F.sum("n") + lam - F.sum(F.col("n") * F.col("n") / (F.col("unit_n") + lam))).alias("m"),
    )
    state = state.withColumn("x", F.lit(0.0)).withColumn("p", F.col("r") / F.col("m"))
    state = stored(state, "effect_steps")
    first = state.agg(F.sum("r"), F.sum(F.col("r") * F.col("r") / F.col("m"))).first()
    base_m = units.agg(F.sum(F.col("unit_n") * lam / (F.col("unit_n") + lam))).first()[0]
    if base_m is None:
        return units.select(unit, F.col("unit_n").cast("bigint").alias("observations"), F.lit(None).cast("double").alias("rating"))
    # The base has no penalty, so its row of the system is the sum of the others'.
    base_x, base_r = 0.0, first[0]
    base_p = base_r / base_m
    size = start = first[1] + base_r**2 / base_m
    while size > start * tolerance**2:
        step = stored(_product(cells, units, state, base_p, unit, setting, penalty), "effect_steps")
        q, p, r, m = (F.col(c) for c in "qprm")
        sums = step.agg(F.sum(q), F.sum(p), F.sum(p * q), F.sum(r * q / m), F.sum(q * q / m), F.sum(r * r / m)).first()
        base_q = sums[0] - penalty * sums[1]
        length = size / (sums[2] + base_p * base_q)
        base_x, base_r = base_x + length * base_p, base_r - length * base_q
        left = sums[5] - 2 * length * sums[3] + length**2 * sums[4] + base_r**2 / base_m
        turn, size = left / size, left
        new_r = r - F.lit(length) * q
        state = step.select(
            *setting, "n", "m", (F.col("x") + F.lit(length) * p).alias("x"), new_r.alias("r"),
            (new_r / m + F.lit(turn) * p).alias("p"),
        )
        base_p = base_r / base_m + turn * base_p
    effects = _unit_sums(cells, state.select(*setting, F.col("x").alias("v")), unit, setting)
    effect = (F.col("unit_total") - F.col("unit_n") * F.lit(base_x) - F.col("g")) / (F.col("unit_n") + lam)
    return units.join(effects, unit).select(
        unit, F.col("unit_n").cast("bigint").alias("observations"), (F.lit(base_x) + effect).alias("rating")
    )
