"""Forecasting each segment's mean speed one five-minute window ahead."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    inline,
    lit,
    stddev_pop,
    struct,
)

from roadwatch.functions.measures import direction_sign, wide
from roadwatch.models import HOLDOUT_FROM_S
from roadwatch.models.scoring import TYPICAL_MPH, feature_vector, clip_speed
from roadwatch.operators.traffic import CELL_KEY, CELL_SECONDS, segment_speeds
from roadwatch.scaling.reuse import materialize
from roadwatch.scaling.timeline import Timeline
from roadwatch.schema import ROAD_KEY, SEGMENT_KEY

# Offsets of the cells used as lag features: (segments downstream, lag in windows).
_NEIGHBOUR_OFFSETS = {
    "here": (0, 1),
    "here_earlier": (0, 2),
    "behind": (-1, 1),
    "further_behind": (-3, 1),
    "ahead": (1, 1),
}

# Pseudo-count that shrinks means based on few reports towards the global mean.
_PRIOR_REPORTS = 3


def segment_speed_forecast(
    reports: DataFrame, holdout_from: int = HOLDOUT_FROM_S
) -> DataFrame:
    """Return the actual mean speed and a one-step-ahead forecast for each cell from ``holdout_from`` onwards.

    A ridge regression is trained on the earlier cells, using the segment's own history and the latest
    speeds around it as features.
    """
    cells = materialize(
        segment_speeds(reports).withColumn(
            "total", clip_speed("mean_spd") * col("reports")
        )
    )
    is_training = col("window_start") < holdout_from
    global_mean, stddev = (
        cells.where(is_training)
        .agg(avg(clip_speed("mean_spd")), stddev_pop("mean_spd"))
        .first()
    )
    if not stddev:
        forecast = lit(TYPICAL_MPH if global_mean is None else global_mean)
        return cells.where(~is_training).select(
            *CELL_KEY, "mean_spd", forecast.alias("forecast_spd")
        )

    def smoothed_deviation(source: str) -> Column:
        count, total = (
            coalesce(f"{source}_{measure}", lit(0)) for measure in ("reports", "total")
        )
        return (total - count * global_mean) / (count + _PRIOR_REPORTS)

    features = {
        source: smoothed_deviation(source)
        for source in ("history", *_NEIGHBOUR_OFFSETS)
    }
    examples = materialize(
        _with_history(cells)
        .join(_gather_neighbour_totals(cells), [*CELL_KEY], "left")
        .select(
            *CELL_KEY,
            "mean_spd",
            clip_speed("mean_spd").alias("label"),
            feature_vector(features).alias("features"),
        )
    )
    model = LinearRegression(solver="normal", regParam=0.1).fit(
        examples.where(is_training)
    )
    forecasts = model.transform(examples.where(~is_training))
    return forecasts.select(
        *CELL_KEY, "mean_spd", clip_speed("prediction").alias("forecast_spd")
    )


def _with_history(cells: DataFrame) -> DataFrame:
    """Add running totals over all earlier windows of the cell's segment. Integers keep the sums exact."""
    cell_totals = {
        "history_reports": col("reports"),
        "history_total": F.round("total").cast("long"),
    }
    running_totals = (
        Timeline.of(cells, SEGMENT_KEY, ["window_start"])
        .with_running_sum(**cell_totals)
        .rows
    )
    return running_totals.withColumns(
        {name: col(name) - value for name, value in cell_totals.items()}
    )


def _gather_neighbour_totals(cells: DataFrame) -> DataFrame:
    """Explode each cell's totals to the later cells that use them as features, then pivot in a single shuffle."""
    targets = (
        struct(
            lit(name).alias("source"),
            (wide("seg") - direction_sign() * segment_offset).alias("seg"),
            (col("window_start") + window_lag * CELL_SECONDS).alias("window_start"),
        )
        for name, (segment_offset, window_lag) in _NEIGHBOUR_OFFSETS.items()
    )
    exploded = cells.select(*ROAD_KEY, "reports", "total", inline(array(*targets)))
    return exploded.groupBy(*CELL_KEY).agg(
        *(
            expr(f"max(if(source = '{name}', {measure}, NULL)) AS {name}_{measure}")
            for name in _NEIGHBOUR_OFFSETS
            for measure in ("reports", "total")
        )
    )
