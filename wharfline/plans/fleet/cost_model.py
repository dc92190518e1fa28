"""Estimate freight cost from historical shipments so that finance can spot unusual charges.

Cost follows a power law in weight, so the model is a log-log linear regression per vehicle type, with an intercept
offset for each cargo type on that vehicle. It is fitted in one pass from sufficient statistics per vehicle and cargo.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from wharfline.operators.aggregates import compute_subtotals
from wharfline.operators.joins import join_to_lookup
from wharfline.plans.fleet.silver import read_shipments
from wharfline.plans.registry import job
from wharfline.sources.tables import SourceLike
from wharfline.workspace import Workspace

# Shrinkage strength: at this many shipments, a group's own estimate and its parent group's have equal weight.
PRIOR_ROWS = 5


@dataclass(frozen=True)
class CostModel:
    """Global coefficients (`overall`, None without training rows), per-vehicle coefficients and cargo offsets."""

    overall: Row | None
    vehicles: DataFrame
    cargoes: DataFrame

    def predict(self, shipments: DataFrame) -> DataFrame:
        """Add `predicted_cost`, capped at 1e16. Unseen types fall back to the parent group's coefficients."""
        if self.overall is None:
            return shipments.withColumn("predicted_cost", F.lit(None).cast("double"))
        df = join_to_lookup(
            _add_features(shipments),
            self.vehicles,
            ["vehicle"],
            "left",
            match_nulls=True,
        )
        df = join_to_lookup(
            df, self.cargoes, ["vehicle", "cargo"], "left", match_nulls=True
        )
        df = df.fillna(
            {
                "intercept": self.overall.intercept,
                "slope": self.overall.slope,
                "shift": 0.0,
            }
        )
        cost = F.expr("round(exp(least(intercept + slope * x + shift, ln(1e16))), 2)")
        return df.select(*shipments.columns, cost.alias("predicted_cost"))


def fit_cost_model(shipments: DataFrame, workspace: Workspace) -> CostModel:
    """Fit the model to silver shipments with a positive cost.

    The statistics and offsets are stored under `models`, which also gives Spark size estimates for broadcast joins.
    """
    training_data = _add_features(shipments).withColumn("y", F.ln("shipment_cost"))
    terms = {
        "n": "1",
        "sx": "x",
        "sy": "y",
        "sxx": "x * x",
        "sxy": "x * y",
        "cost": "double(shipment_cost)",
    }
    stats = compute_subtotals(
        training_data,
        ["vehicle", "cargo"],
        {name: F.sum(F.expr(term)) for name, term in terms.items()},
    )
    stats = workspace.store(stats, "models/cost")

    mean_cost = F.expr("cost / n").alias("mean_cost")
    overall = (
        stats.filter("level = 3")
        .select(*_line(F.expr("sy / n"), F.lit(0.0)), mean_cost)
        .first()
    )
    prior = (overall.intercept, overall.slope) if overall else (0.0, 0.0)
    vehicle_coeffs = stats.filter("level = 1").select(
        "vehicle", *_line(*map(F.lit, prior))
    )
    offset = _shrunk_residual(F.col("intercept"), F.col("slope")).alias("shift")
    cargo_stats = join_to_lookup(
        stats.filter("level = 0"), vehicle_coeffs, ["vehicle"], match_nulls=True
    )
    return CostModel(
        overall,
        vehicle_coeffs,
        workspace.store(cargo_stats.select("vehicle", "cargo", offset), "models/cargo"),
    )


@job
def fleet_cost_estimate(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    score_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Train on shipments before `score_from` and publish predicted costs for those on or after it.

    The `cost_model` report compares the model's mean absolute error with a baseline that always predicts the mean.
    """
    workspace = workspace or Workspace.scratch(spark)
    shipments = read_shipments(spark, source).filter(F.col("shipment_cost") > 0)
    model = fit_cost_model(
        shipments.filter(F.col("shipment_date") < score_from), workspace
    )
    scored = model.predict(shipments.filter(F.col("shipment_date") >= score_from))

    def mean_absolute_error(prediction: Column) -> Column:
        return F.avg(F.abs(F.col("shipment_cost") - prediction.cast("double")))

    metrics = Observation()
    estimates = scored.select(
        "shipment_id", "shipment_date", "shipment_cost", "predicted_cost"
    ).observe(
        metrics,
        mean_absolute_error(F.col("predicted_cost")).alias("model_error"),
        mean_absolute_error(
            F.lit(model.overall.mean_cost if model.overall else None)
        ).alias("baseline_error"),
    )
    published = workspace.publish(estimates, "gold/cost_estimates")
    workspace.report("cost_model", metrics.get)
    return published


def _add_features(shipments: DataFrame) -> DataFrame:
    return shipments.withColumns(
        {
            "vehicle": F.lower("vehicle_type"),
            "cargo": F.lower("cargo_type"),
            "x": F.ln("shipment_weight_kg"),
        }
    )


def _line(prior_intercept: Column, prior_slope: Column) -> list[Column]:
    """Return least-squares intercept and slope, shrunk towards the prior for small groups or low weight variance."""
    slope = (F.expr("sxy - sx * sy / n") + PRIOR_ROWS * prior_slope) / (
        F.expr("sxx - sx * sx / n") + PRIOR_ROWS
    )
    adjusted_intercept = prior_intercept + (prior_slope - slope) * F.expr("sx / n")
    return [
        (adjusted_intercept + _shrunk_residual(adjusted_intercept, slope)).alias(
            "intercept"
        ),
        slope.alias("slope"),
    ]


def _shrunk_residual(intercept: Column, slope: Column) -> Column:
    """Return a group's mean residual from the given regression line, shrunk towards zero for small groups."""
    return (F.col("sy") - F.col("n") * intercept - F.col("sx") * slope) / (
        F.col("n") + PRIOR_ROWS
    )
