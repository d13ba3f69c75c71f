"""Reporting commands: previews, named queries, sketches and models."""

from __future__ import annotations

import json

from tickloom.analytics import sketches
from tickloom.catalog import get_query_registry
from tickloom.cli.options import LAYERS, Call, command
from tickloom.models import forecasts
from tickloom.models.misprints import BadTickModel
from tickloom.models.store import load_report
from tickloom.plans import views

_FORECASTS = {
    "direction": forecasts.forecast_direction,
    "volume": forecasts.forecast_volume,
}
_QUERY_NAME_OPTION = {
    "required": True,
    "choices": sorted(get_query_registry()),
    "metavar": "QUERY",
}


@command(*LAYERS)
def preview(call: Call) -> None:
    """Show ten rows of each layer."""
    views.preview(*(call.table(layer).read() for layer in LAYERS)).show(
        30, truncate=False
    )


@command("data", "output", name=_QUERY_NAME_OPTION)
def report(call: Call) -> None:
    """Run a named query on a data directory."""
    call.deliver(get_query_registry()[call.name](call.spark, call.data))


@command("silver", "sketches", "dates")
def sketch(call: Call) -> None:
    """Store daily sketches of the distinct symbols and trades in silver."""
    sketch_table = call.table("sketches", sketches.DAILY_SKETCHES)
    sketches.store_daily_sketches(call.table("silver"), sketch_table, call.dates)


@command("sketches", "output")
def distinct_counts(call: Call) -> None:
    """Estimate distinct symbols and trades per day, week and month from the stored sketches."""
    sketch_table = call.table("sketches", sketches.DAILY_SKETCHES)
    call.deliver(sketches.distinct_counts(sketch_table.read()))


@command("bronze", "reviews", "model", "cutoff")
def train_misprints(call: Call) -> None:
    """Train the bad-tick model, save it to a new directory and print its test-set metrics."""
    model = BadTickModel(call.table("bronze").read(), call.model)
    print(json.dumps(model.train(call.spark.read.parquet(call.reviews), call.cutoff)))


@command("bronze", "model", "dates", "output")
def score_misprints(call: Call) -> None:
    """Score bronze ticks with a saved bad-tick model."""
    ticks = call.table("bronze").read_dates(call.dates)
    call.deliver(BadTickModel(ticks, call.model).score())


@command("gold", "model", "cutoff")
def train_forecasts(call: Call) -> None:
    """Train the direction and volume models, save them to a new directory and print metrics."""
    reports = {}
    for name, train_fn in _FORECASTS.items():
        train_fn(call.table("gold").read(), f"{call.model}/{name}", call.cutoff.date())
        reports[name] = load_report(call.spark, f"{call.model}/{name}")
    print(json.dumps(reports))


@command("gold", "model", "output")
def outlook(call: Call) -> None:
    """Forecast the day after each symbol's latest bar with the saved models."""
    model_paths = (f"{call.model}/{name}" for name in _FORECASTS)
    call.deliver(forecasts.outlook(call.table("gold").read(), *model_paths))
