"""Recover dates, explore and forecast masked daily registration counts."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelcast.domain import (
    FEATURES,
    FIRST_CANDIDATE,
    LAST_CANDIDATE,
    VALIDATION_START,
    WIDE_GRID,
)
from panelcast.models.boosting import TreeSettings
from panelcast.models.office_search import Halving
from panelcast.models.per_office import OFFICE_SETTINGS
from panelcast.models.tuning import settings_grid, within_budget
from panelcast.operators.alignment import AlignmentCosts
from panelcast.operators.keyed_panel import (
    KEY,
    build_key_table,
    with_group_flags,
    with_recovered_dates,
)
from panelcast.operators.level_shifts import PENALTY_WEIGHT, MIN_SEGMENT_LENGTH
from panelcast.plans import (
    aligned,
    comparison,
    daily_totals,
    experiments,
    forecast,
    preparation,
)
from panelcast.plans.datasets import publish_level_adjusted_counts
from panelcast.plans.exploration import explore
from panelcast.plans.full_method import run_full_method
from panelcast.plans.ingest import load_csv_folder
from panelcast.plans.keyed import publish_keyed_panel, run_keyed_forecast
from panelcast.plans.long_range import run_long_range_forecast
from panelcast.plans.preparation import SEAMS, Dating
from panelcast.plans.reconciled import run_reconciled_forecast
from panelcast.plans.refresh import IncrementalForecast
from panelcast.plans.staged_run import StagedRun
from panelcast.plans.start_date import search_start_dates
from panelcast.plans.tuned import run_tuned_forecast
from panelcast.session import session_builder
from panelcast.sources.delimited import DelimitedSource
from panelcast.sources.exports import PANEL_COMPRESSION, write_stage
from panelcast.sources.tables import Source, create_parquet_source
from panelcast.streaming.counts import (
    DailyTotalsStream,
    DateMapStream,
    LabelledHistoryStream,
)
from panelcast.streaming.feeds import process_available_data, create_stream_source
from panelcast.streaming.files import FileIngestStream

Command = Callable[[Source, argparse.Namespace], None]

STREAMS = {
    "files": FileIngestStream,
    "totals": DailyTotalsStream,
    "dates": DateMapStream,
    "labels": LabelledHistoryStream,
}
TREE_OPTIONS = tuple(WIDE_GRID)
COST_OPTION_DEFAULTS = {
    f"{field.name}_cost": field.default for field in fields(AlignmentCosts)
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    if args.text:
        source = DelimitedSource(spark, args.input, f"{args.output}/rejected_lines")
    else:
        source = create_parquet_source(spark, args.input)
    args.command(source, args)


def _forecast(source: Source, args: argparse.Namespace) -> None:
    """Cross-validate and fit a model per office, forecast all requests and save all stages."""
    grid = settings_grid({name: getattr(args, name) for name in TREE_OPTIONS})
    forecast.run_forecast(
        source,
        args.output,
        grid,
        _dating_from_args(args),
        args.features,
        args.strict,
        args.compression,
    )


def _forecast_per_office(source: Source, args: argparse.Namespace) -> None:
    """Forecast all requests without cross-validation or intermediate outputs."""
    forecast.run_office_forecasts(
        source, args.output, _tree_settings_from_args(args), _dating_from_args(args)
    )


def _forecast_unknown_start(source: Source, args: argparse.Namespace) -> None:
    """Infer each history's start date, then forecast all requests."""
    forecast.run_forecast_from_inferred_start(
        source,
        args.output,
        args.first,
        args.last,
        _tree_settings_from_args(args),
        _dating_from_args(args),
    )


def _forecast_full(source: Source, args: argparse.Namespace) -> None:
    """Forecast all requests using festival, weather and statistical features plus manual rules."""
    run_full_method(
        source,
        args.output,
        args.validate_from,
        _tree_settings_from_args(args),
        _dating_from_args(args),
    )


def _forecast_by_group(source: Source, args: argparse.Namespace) -> None:
    """Forecast each request with the saved model for its brand group."""
    forecast.run_brand_group_forecast(
        source, args.output, args.model, _dating_from_args(args)
    )


def _forecast_tuned(source: Source, args: argparse.Namespace) -> None:
    """Run a hyperparameter grid search and forecast all requests with the best settings."""
    grid = settings_grid({name: getattr(args, name) for name in TREE_OPTIONS})
    halving = None if args.exhaustive else Halving(args.first_cells)
    run_tuned_forecast(
        source, args.output, grid, halving, _dating_from_args(args), args.resume
    )


def _forecast_aligned(source: Source, args: argparse.Namespace) -> None:
    """Align the history and horizon with the calendar, then forecast all requests."""
    aligned.run_aligned_forecast(
        source,
        args.output,
        args.first,
        args.last,
        _costs(args),
        _tree_settings_from_args(args),
        _dating_from_args(args),
    )


def _forecast_reconciled(source: Source, args: argparse.Namespace) -> None:
    """Produce reconciled brand and daily total forecasts, and record the holdout error."""
    run_reconciled_forecast(
        source,
        args.output,
        args.validate_from,
        _tree_settings_from_args(args),
        _dating_from_args(args),
        args.weighted,
    )


def _backtest_methods(source: Source, args: argparse.Namespace) -> None:
    """Backtest every forecast method on the past horizon without using its released counts."""
    comparison.replay_methods(source, args.output)


def _score_methods(source: Source, args: argparse.Namespace) -> None:
    """Rank the backtested methods per office against the input's released counts."""
    comparison.score_methods(source("released_counts"), args.replay, args.output)


def _forecast_best(source: Source, args: argparse.Namespace) -> None:
    """Forecast each office's requests with its best-scoring method."""
    comparison.run_best_methods(source, args.output, args.scores)


def _build_key_panel(source: Source, args: argparse.Namespace) -> None:
    """Build a dense daily panel from the counts and keys tables."""
    panel = publish_keyed_panel(
        _load_counts(source, args), _load_keys(source), args.output
    )
    panel.write.parquet(f"{args.output}/panel")


def _forecast_keys(source: Source, args: argparse.Namespace) -> None:
    """Forecast future days for every row of the keys table, using the counts table."""
    inputs = _load_counts(source, args), _load_keys(source), source("work_calendar")
    run_keyed_forecast(*inputs, args.output, args.days, _tree_settings_from_args(args))


def _forecast_ahead(source: Source, args: argparse.Namespace) -> None:
    """Forecast every calendar day ahead using only the history and calendars."""
    run_long_range_forecast(
        source, args.output, args.start, args.days, _tree_settings_from_args(args)
    )


def _refresh(source: Source, args: argparse.Namespace) -> None:
    """Retrain and publish for offices whose inputs changed since the last run on this output."""
    IncrementalForecast(
        SparkSession.active(),
        args.output,
        _tree_settings_from_args(args),
        _dating_from_args(args),
    ).refresh(source)


def _forecast_daily_totals(source: Source, args: argparse.Namespace) -> None:
    """Forecast the total across brands for each day in the horizon."""
    daily_totals.run_daily_totals(
        source, args.output, _tree_settings_from_args(args), _dating_from_args(args)
    )


def _score_totals(source: Source, args: argparse.Namespace) -> None:
    """Score published daily totals against the input's released counts."""
    daily_totals.score_daily_totals(source("released_counts"), args.totals, args.output)


def _find_start_dates(source: Source, args: argparse.Namespace) -> None:
    """Infer the actual start date of each masked history."""
    start_dates = search_start_dates(source, args.output, args.first, args.last)
    write_stage(start_dates, f"{args.output}/start_dates")


def _align_dates(source: Source, args: argparse.Namespace) -> None:
    """Recover masked dates, allowing for an unknown start, long closures and incorrect weekdays."""
    aligned.publish_aligned_dates(
        source, args.output, args.first, args.last, _costs(args)
    )


def _adjust_level_shifts(source: Source, args: argparse.Namespace) -> None:
    """Detect level shifts in each series and rescale its counts to the latest level."""
    counts = publish_level_adjusted_counts(
        source, args.output, args.penalty, args.shortest, args.start
    )
    counts.write.parquet(f"{args.output}/counts")


def _read_csv(_: Source, args: argparse.Namespace) -> None:
    """Load the selected columns of all CSV files under the input directory into a typed table."""
    columns = load_csv_folder(
        SparkSession.active(), args.input, args.columns, args.output
    )
    columns.table().write.parquet(f"{args.output}/table")


def _explore(source: Source, args: argparse.Namespace) -> None:
    """Write the tables used for exploratory charts of the history."""
    write_stage(explore(source, args.output), f"{args.output}/headlines")


def _tune(source: Source, args: argparse.Namespace) -> None:
    """Search the wide hyperparameter grid. Rerun with the same output to resume."""
    candidates = within_budget(settings_grid(WIDE_GRID), args.budget)
    experiments.search_grid(source, args.output, candidates, _dating_from_args(args))


def _tune_groups(source: Source, args: argparse.Namespace) -> None:
    """Tune the tree depth for each brand group and save the five models."""
    grid = experiments.depth_grid(_tree_settings_from_args(args))
    experiments.search_by_brand_group(
        source, args.output, grid, _dating_from_args(args)
    )


def _train(source: Source, args: argparse.Namespace) -> None:
    """Fit one model per office and save the models to the output directory."""
    spine = preparation.build_training_spine(source, _dating_from_args(args))
    forecast.train_and_save(
        spine, args.output, FEATURES, _tree_settings_from_args(args)
    )


def _score(source: Source, args: argparse.Namespace) -> None:
    """Score the whole horizon with saved models."""
    _, horizon = preparation.split_at_horizon(
        preparation.prepare_spine(source, _dating_from_args(args))
    )
    predictions = forecast.score_with_saved(
        preparation.office_rows(horizon), args.model
    )
    write_stage(predictions, f"{args.output}/predictions")


def _explain(source: Source, args: argparse.Namespace) -> None:
    """Compute feature contributions to the saved models' forecast for each horizon day."""
    spine = preparation.prepare_spine(source, _dating_from_args(args))
    forecast.explain_with_saved(spine, args.model, args.output)


def _prepare(_: Source, args: argparse.Namespace) -> None:
    """Save history, dates, panel and features. Rerun with the same output to resume."""
    StagedRun(SparkSession.active(), args.output).start(
        args.input, _dating_from_args(args)
    )


def _stream(_: Source, args: argparse.Namespace) -> None:
    """Process new data in the input feeds since the last run with the same output."""
    spark = SparkSession.active()
    options = {"start": args.start} if args.job == "dates" else {}
    process_available_data(
        STREAMS[args.job](spark, args.output, **options).job(
            create_stream_source(spark, args.input)
        )
    )


def _dating_from_args(args: argparse.Namespace) -> Dating:
    return Dating(
        **{f.name: getattr(args, f.name) for f in fields(Dating) if f.name in args}
    )


def _tree_settings_from_args(args: argparse.Namespace) -> TreeSettings:
    return TreeSettings(
        **{name: getattr(args, name) for name in TREE_OPTIONS if name in args}
    )


def _costs(args: argparse.Namespace) -> AlignmentCosts:
    return AlignmentCosts(*(getattr(args, name) for name in COST_OPTION_DEFAULTS))


def _load_counts(source: Source, args: argparse.Namespace) -> DataFrame:
    counts = source("counts")
    return (
        counts
        if "date_t" in counts.columns
        else with_recovered_dates(counts, args.start)
    )


def _load_keys(source: Source) -> DataFrame:
    keys = build_key_table(source("keys"), KEY, "key_group")
    groups = keys.select("key_group").dropna().distinct()
    return with_group_flags(keys, groups, "key_group", order="key_group")


def _parse_year_month(text: str) -> tuple[int, int]:
    month_start = date.fromisoformat(f"{text}-01")
    return month_start.year, month_start.month


def _date_option(default: date, help_text: str) -> dict:
    return {
        "type": date.fromisoformat,
        "default": default,
        "help": f"{help_text} ({default})",
    }


def _numeric_option(default: float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} ({default})",
    }


def _grid_option(values: Sequence[float]) -> dict:
    help_text = f"values to try ({' '.join(map(str, values))})"
    return {"type": type(values[0]), "nargs": "+", "default": values, "help": help_text}


def _tree_options(
    defaults: TreeSettings, names: Sequence[str], several: bool = False
) -> dict:
    options = {}
    for name in names:
        value = getattr(defaults, name)
        options[name] = {"type": type(value), "default": value, "help": f"({value})"}
        if several:
            options[name] = _grid_option([value])
    return options


def _parser() -> argparse.ArgumentParser:
    defaults = Dating()
    text_opts = {
        "text": {"action": "store_true", "help": "the inputs are delimited files"}
    }
    start_opts = {"start": _date_option(defaults.start, "first date of every history")}
    horizon_opts = text_opts | {
        "last_sales_month": {
            "type": _parse_year_month,
            "default": defaults.last_sales_month,
            "help": "extend sales to this month ({}-{:02})".format(
                *defaults.last_sales_month
            ),
        },
        "seam": {
            "choices": SEAMS,
            "default": defaults.seam,
            "help": "how the horizon is joined on",
        },
        "repair_weeks": {
            "action": "store_true",
            "help": "put back weeks lost in long closures",
        },
        "stage": {
            "choices": "AB",
            "default": defaults.stage,
            "help": "the horizon to forecast",
        },
    }
    date_opts = horizon_opts | start_opts
    tree_opts = _tree_options(OFFICE_SETTINGS, TREE_OPTIONS)
    parquet_date_opts = {
        name: option for name, option in date_opts.items() if name not in text_opts
    }
    start_range_opts = {
        "first": _date_option(FIRST_CANDIDATE, "first start date to try"),
        "last": _date_option(LAST_CANDIDATE, "last start date to try"),
    }
    forecast_opts = _tree_options(OFFICE_SETTINGS, TREE_OPTIONS, several=True) | {
        "strict": {"action": "store_true", "help": "fail on an unanswerable request"},
        "compression": {
            "default": PANEL_COMPRESSION,
            "help": "codec for large text, or none",
        },
        "features": {
            "nargs": "+",
            "choices": FEATURES,
            "default": FEATURES,
            "metavar": "NAME",
        },
    }
    holdout_opts = {
        "validate_from": _date_option(VALIDATION_START, "first held-out date")
    }
    days_opts = {
        "days": {"type": int, "default": 730, "help": "days to forecast (730)"}
    }
    budget_opts = {"budget": {"type": int, "default": 4, "help": "points to try (4)"}}
    cost_opts = {
        name: _numeric_option(cost, "price in a dating")
        for name, cost in COST_OPTION_DEFAULTS.items()
    }
    search_opts = {name: _grid_option(values) for name, values in WIDE_GRID.items()} | {
        "exhaustive": {
            "action": "store_true",
            "help": "score every point on every fold",
        },
        "first_cells": _numeric_option(
            Halving.first_cells, "folds on which every point is scored"
        ),
        "resume": {"help": "the folder search of a stopped run"},
    }
    weight_opts = {
        "weighted": {"action": "store_true", "help": "move reliable series least"}
    }
    level_shift_opts = {
        "penalty": _numeric_option(PENALTY_WEIGHT, "weight of the cost of a cut"),
        "shortest": _numeric_option(
            MIN_SEGMENT_LENGTH, "fewest counts between two shifts"
        ),
    }

    def upstream_option(name: str, commands: str) -> dict:
        return {name: {"required": True, "help": f"the output of {commands}"}}

    commands: dict[str, tuple[Command, dict]] = {
        "forecast": (_forecast, date_opts | forecast_opts),
        "forecast-per-office": (_forecast_per_office, date_opts | tree_opts),
        "forecast-unknown-start": (
            _forecast_unknown_start,
            horizon_opts | tree_opts | start_range_opts,
        ),
        "forecast-full": (_forecast_full, date_opts | tree_opts | holdout_opts),
        "forecast-by-group": (
            _forecast_by_group,
            date_opts | upstream_option("model", "tune-groups"),
        ),
        "forecast-tuned": (_forecast_tuned, date_opts | search_opts),
        "forecast-aligned": (
            _forecast_aligned,
            horizon_opts | tree_opts | start_range_opts | cost_opts,
        ),
        "forecast-reconciled": (
            _forecast_reconciled,
            date_opts | tree_opts | holdout_opts | weight_opts,
        ),
        "replay-methods": (_backtest_methods, {}),
        "score-methods": (
            _score_methods,
            text_opts | upstream_option("replay", "replay-methods"),
        ),
        "forecast-best": (_forecast_best, upstream_option("scores", "score-methods")),
        "key-panel": (_build_key_panel, start_opts),
        "forecast-keys": (_forecast_keys, start_opts | tree_opts | days_opts),
        "forecast-ahead": (
            _forecast_ahead,
            text_opts | start_opts | tree_opts | days_opts,
        ),
        "refresh": (_refresh, parquet_date_opts | tree_opts),
        "daily-totals": (_forecast_daily_totals, date_opts | tree_opts),
        "score-totals": (
            _score_totals,
            text_opts | upstream_option("totals", "daily-totals"),
        ),
        "start-date": (_find_start_dates, text_opts | start_range_opts),
        "align-dates": (_align_dates, text_opts | start_range_opts | cost_opts),
        "level-shifts": (
            _adjust_level_shifts,
            text_opts | start_opts | level_shift_opts,
        ),
        "read-csv": (
            _read_csv,
            {"columns": {"nargs": "+", "required": True, "metavar": "NAME"}},
        ),
        "explore": (_explore, text_opts),
        "tune": (_tune, date_opts | budget_opts),
        "tune-groups": (
            _tune_groups,
            date_opts | _tree_options(TreeSettings(), TREE_OPTIONS[1:]),
        ),
        "train": (_train, date_opts | tree_opts),
        "score": (_score, date_opts | upstream_option("model", "train or tune")),
        "explain": (_explain, date_opts | upstream_option("model", "train")),
        "prepare": (_prepare, parquet_date_opts),
        "stream": (
            _stream,
            start_opts | {"job": {"required": True, "choices": STREAMS}},
        ),
    }
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (command, options) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("input", help="folder of the input tables")
        subparser.add_argument("output", help="folder for what the job writes")
        for option, kwargs in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
        subparser.set_defaults(command=command, text=False)
    return parser
