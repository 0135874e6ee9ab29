"""Command-line interface with one subcommand per job. Exits with a non-zero status on failure."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from rosterlens.analytics.outcomes import outcomes_by_decile
from rosterlens.analytics.risk_lists import with_scores
from rosterlens.functions.draws import DEFAULT_SEED
from rosterlens.jobs import (
    attrition,
    diversity,
    exports,
    performance,
    scoring,
    training,
)
from rosterlens.jobs.dashboard import publish_dashboard
from rosterlens.jobs.directory import refresh_directory
from rosterlens.jobs.erasure import PURGED_STORES, IncompleteErasureError, purge_erased
from rosterlens.jobs.ingest import ingest_employees
from rosterlens.jobs.monthly import REPORTS, MonthlyRun
from rosterlens.jobs.refresh import refresh_model, train_first_model
from rosterlens.jobs.scorecard import refit_scorecard, score_with_scorecard
from rosterlens.learning.families import FAMILIES, FOREST, Family, Settings
from rosterlens.learning.features import RATIO_FORMULAS
from rosterlens.learning.model import AttritionModel, read_model_report
from rosterlens.learning.preparation import Recipe
from rosterlens.learning.scaling import IMPUTATION_STRATEGIES
from rosterlens.learning.stages import as_pipeline
from rosterlens.learning.tuning import Budget
from rosterlens.plans.catalogue import all_queries
from rosterlens.schema import (
    EMPLOYEE_LINES_SCHEMA,
    EMPLOYEE_UPDATES_SCHEMA,
    NEW_JOINERS_SCHEMA,
)
from rosterlens.session import get_session
from rosterlens.sources.bucketed import save_bucketed
from rosterlens.sources.employee_table import EmployeeTable
from rosterlens.sources.store import Store, Table
from rosterlens.sources.tables import load_employees, load_scores, stream_parquet
from rosterlens.streaming.activity import UpdateActivity
from rosterlens.streaming.directory import LiveDirectory
from rosterlens.streaming.headcount import LiveHeadcount
from rosterlens.streaming.ingest import LineIngest
from rosterlens.streaming.scoring import JoinerScoring
from rosterlens.streaming.watchlist import RiskWatchlist

log = logging.getLogger("rosterlens")

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

# Options without a default are required.
_OPTIONS = {
    "employees": {
        "help": "employees: Parquet, CSV with a header, a store, or table:NAME"
    },
    "lines": {
        "help": "raw exports: a folder of CSV files, or a Parquet table of lines"
    },
    "updates": {"help": "Parquet files of re-sent employee records"},
    "joiners": {"help": "Parquet files of new joiners"},
    "scores": {"help": "employee_id and probability: Parquet, or table:NAME"},
    "offsets": {"help": "Parquet table of manager_id and risk_offset"},
    "tables": {"help": "a folder with the Parquet input tables"},
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "store": {"help": "a location that an earlier job wrote to"},
    "prefix": {"help": "how the new catalog tables' names begin, such as hr.november"},
    "buckets": {
        "type": int,
        "help": "the number of buckets; aim at a few hundred MB in each",
    },
    "model": {"help": "where the model is saved"},
    "output": {"help": "where the result is stored"},
    "period": {"help": "the month to report, as YYYY-MM"},
    "first": {"help": "the first month, as YYYY-MM"},
    "last": {"help": "the last month, as YYYY-MM"},
    "stores": {
        "type": json.loads,
        "help": f"JSON paths by kind: {', '.join(PURGED_STORES)}",
    },
    "in-place": {
        "action": "store_true",
        "default": False,
        "help": "keep no versions in OUTPUT",
    },
    "limit": {
        "type": int,
        "default": 10,
        "help": "the length of each department's list",
    },
    "reports": {
        "nargs": "+",
        "choices": REPORTS,
        "default": REPORTS,
        "help": "what to build",
    },
    "family": {"choices": FAMILIES, "help": "the kind of model"},
    "families": {
        "nargs": "+",
        "choices": FAMILIES,
        "default": FAMILIES,
        "help": "kinds of model",
    },
    "settings": {
        "type": json.loads,
        "default": {},
        "help": 'overrides, such as {"trees": 50}',
    },
    "formulas": {
        "choices": RATIO_FORMULAS,
        "default": "training",
        "help": "for the three ratios",
    },
    "fill": {
        "choices": IMPUTATION_STRATEGIES,
        "default": "median",
        "help": "what replaces a missing number",
    },
    "loss-curve": {
        "action": "store_true",
        "default": False,
        "help": "save a boosted fit's losses",
    },
    "tune-threshold": {
        "action": "store_true",
        "default": False,
        "help": "choose it on folds",
    },
    "seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "the seed of all random draws",
    },
    "folds": {"type": int, "default": Budget.folds, "help": "cross-validation folds"},
    "candidates": {
        "type": int,
        "default": Budget.candidates,
        "help": "the size of the swarm",
    },
    "rounds": {
        "type": int,
        "default": Budget.rounds,
        "help": "how often the swarm moves",
    },
    "tree-scale": {
        "type": float,
        "default": 1.0,
        "help": "a factor on all tree counts",
    },
    "depth-scale": {
        "type": float,
        "default": 1.0,
        "help": "a factor on all tree depths",
    },
    "ids": {
        "nargs": "+",
        "type": int,
        "default": None,
        "help": "score only these employees",
    },
    "interval": {
        "default": None,
        "help": "keep running with this trigger, such as '1 minute'",
    },
}
_FIT_OPTIONS = ("employees", "model", "family", "settings", "seed")
_FAMILY_OPTIONS = (
    "families",
    "tree-scale",
    "depth-scale",
    "seed",
    "folds",
    "fill",
    "formulas",
)
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


@_register_command("lines", "output", "first", "last", "period", "reports")
def monthly(spark: SparkSession, given: Options) -> None:
    """Ingest raw exports and build the directory and reports; resumes if interrupted."""
    periods = (given.first, given.last, given.period)
    MonthlyRun(spark, given.lines, given.output, *periods).run(given.reports)


@_register_command("lines", "output")
def ingest(spark: SparkSession, given: Options) -> None:
    """Ingest raw exports into OUTPUT/employees, writing invalid lines to OUTPUT/quarantine."""
    ingest_employees(
        spark, given.lines, f"{given.output}/employees", f"{given.output}/quarantine"
    )


@_register_command("employees", "updates", "output")
def merge(spark: SparkSession, given: Options) -> None:
    """Merge updates into the employee table, initializing it from EMPLOYEES on the first run."""
    table = EmployeeTable(spark, given.output)
    table.start_from(load_employees(spark, given.employees))
    table.merge(spark.read.parquet(given.updates))


@_register_command("store")
def fold(spark: SparkSession, given: Options) -> None:
    """Compact a merged or streamed employee table by applying all changes to its snapshot."""
    EmployeeTable(spark, given.store).fold()


@_register_command("employees", "scores", "output", "prefix", "buckets")
def bucket(spark: SparkSession, given: Options) -> None:
    """Create bucketed catalog tables PREFIX_employees and PREFIX_scores for shuffle-free joins."""
    tables = {
        "employees": load_employees(spark, given.employees),
        "scores": load_scores(spark, given.scores),
    }
    for name, df in tables.items():
        save_bucketed(
            df, f"{given.prefix}_{name}", f"{given.output}/{name}", given.buckets
        )


@_register_command("employees", "output", "in-place")
def export(spark: SparkSession, given: Options) -> None:
    """Export employees as CSV and print the output directory."""
    print(
        exports.export_employees(spark, given.employees, given.output, given.in_place)
    )


@_register_command("employees", "scores", "output", "in-place")
def export_predictions(spark: SparkSession, given: Options) -> None:
    """Export predictions from a scores table as CSV and print the output directory."""
    scored_df = with_scores(
        load_employees(spark, given.employees), load_scores(spark, given.scores)
    )
    print(exports.export_predictions(scored_df, given.output, given.in_place))


@_register_command("employees", "output")
def directory(spark: SparkSession, given: Options) -> None:
    """Replace the employee directory."""
    refresh_directory(spark, given.employees, given.output)


@_register_command("employees", "output")
def dashboard(spark: SparkSession, given: Options) -> None:
    """Replace the dashboard document."""
    publish_dashboard(spark, given.employees, given.output)


@_register_command("employees", "output", "first", "last")
def diversity_report(spark: SparkSession, given: Options) -> None:
    """Upsert the diversity documents for a range of months."""
    diversity.publish_diversity(
        spark, given.employees, given.output, given.first, given.last
    )


@_register_command("store", "output")
def latest_json(spark: SparkSession, given: Options) -> None:
    """Write the most recently stored diversity document as a JSON file."""
    diversity.export_latest_json(
        diversity.diversity_store(spark, given.store), given.output
    )


@_register_command("employees", "output", "period", "limit")
def performance_report(spark: SparkSession, given: Options) -> None:
    """Upsert one month's top performers document."""
    performance.publish_performance(
        spark, given.employees, given.output, given.period, given.limit
    )


@_register_command("employees", "output", "first", "last", "limit")
def performance_backfill(spark: SparkSession, given: Options) -> None:
    """Upsert the top performers documents for a range of months."""
    months = (given.first, given.last)
    performance.backfill_performance(
        spark, given.employees, given.output, *months, given.limit
    )


@_register_command("employees", "model", "output", "period")
def attrition_report(spark: SparkSession, given: Options) -> None:
    """Upsert one month's attrition document, using probabilities from a saved model."""
    attrition.publish_attrition_from_model(
        spark, given.employees, given.model, given.output, given.period
    )


@_register_command("employees", "scores", "output", "period")
def attrition_report_from_scores(spark: SparkSession, given: Options) -> None:
    """Upsert one month's attrition document, using probabilities from a scores table."""
    scores_df = load_scores(spark, given.scores)
    attrition.publish_attrition(
        spark, given.employees, scores_df, given.output, given.period
    )


@_register_command(
    *_FIT_OPTIONS, "fill", "formulas", "tune-threshold", "folds", "loss-curve"
)
def train(spark: SparkSession, given: Options) -> None:
    """Fit and save one model."""
    job_args = (spark, given.employees, given.model, _build_settings(given), given.seed)
    if given.tune_threshold:
        training.train_with_threshold(
            *job_args, given.folds, _build_preprocessing_config(given)
        )
    else:
        training.train_model(
            *job_args, _build_preprocessing_config(given), given.loss_curve
        )


@_register_command(
    "employees", "model", "output", "settings", "seed", "fill", "formulas"
)
def out_of_bag(spark: SparkSession, given: Options) -> None:
    """Fit a balanced random forest on all employees, then save it and its out-of-bag scores."""
    settings = replace(FAMILIES["balanced_forest"].defaults, **given.settings)
    job_args = (
        spark,
        given.employees,
        given.model,
        settings,
        given.seed,
        _build_preprocessing_config(given),
    )
    Table(spark, given.output).replace(training.train_out_of_bag(*job_args))


@_register_command(*_FIT_OPTIONS, "folds")
def select_recipe(spark: SparkSession, given: Options) -> None:
    """Compare both imputation strategies and both ratio formula sets, and save the best model."""
    job_args = (spark, given.employees, given.model, _build_settings(given), given.seed)
    training.select_recipe(*job_args, given.folds).drop("fitted_means").show(
        truncate=False
    )


@_register_command(*_FIT_OPTIONS, "fill", "formulas")
def train_first(spark: SparkSession, given: Options) -> None:
    """Fit and save the initial champion model for the refresh command."""
    job_args = (spark, given.employees, given.model, _build_settings(given), given.seed)
    train_first_model(*job_args, _build_preprocessing_config(given))


@_register_command("employees", "model")
def refresh(spark: SparkSession, given: Options) -> None:
    """Train a challenger and promote it if it outperforms the saved model on the holdout set."""
    refresh_model(spark, given.employees, given.model)


@_register_command("employees", "output", *_FAMILY_OPTIONS)
def compare(spark: SparkSession, given: Options) -> None:
    """Rank model families using their default hyperparameters."""
    job_args = (
        spark,
        given.employees,
        given.output,
        _build_families(given),
        given.seed,
    )
    leaderboard_df = training.compare_baselines(
        *job_args, given.folds, _build_preprocessing_config(given)
    )
    leaderboard_df.drop("settings").show(truncate=False)


@_register_command("employees", "output", *_FAMILY_OPTIONS)
def forest_sizes(spark: SparkSession, given: Options) -> None:
    """Evaluate each forest family's sizes; show the best and the cheapest with a similar score."""
    forests = [
        family for family in _build_families(given) if family.defaults.learner == FOREST
    ]
    if not forests:
        raise ValueError("only forests have sizes to compare")
    for family in forests:
        job_args = (
            spark,
            given.employees,
            f"{given.output}/{family.name}",
            family,
            given.seed,
        )
        sizes_df = training.compare_forest_sizes(
            *job_args, given.folds, _build_preprocessing_config(given)
        )
        print(family.name)
        sizes_df.filter("is_best OR is_enough").drop("fold_f1").show()


@_register_command("employees", "output", *_FAMILY_OPTIONS, "candidates", "rounds")
def tune(spark: SparkSession, given: Options) -> None:
    """Tune each model family's hyperparameters, saving every trial; resumes if interrupted."""
    job_args = (
        spark,
        given.employees,
        given.output,
        _build_families(given),
        given.seed,
    )
    for search in training.tune_families(
        *job_args, _build_search_budget(given), _build_preprocessing_config(given)
    ):
        print(search.family.name, search.best.cv_f1, search.best.settings)


@_register_command("employees", "model", *_FAMILY_OPTIONS, "candidates", "rounds")
def select(spark: SparkSession, given: Options) -> None:
    """Compare and tune model families, then refit, test and save the best."""
    job_args = (spark, given.employees, given.model, _build_families(given), given.seed)
    training.select_best_model(
        *job_args, _build_search_budget(given), _build_preprocessing_config(given)
    )
    read_model_report(spark, given.model, "selection").show(truncate=False)


@_register_command("employees", "model", "output")
def diagnose(spark: SparkSession, given: Options) -> None:
    """Score all employees with a saved model, and write predictions and diagnostics."""
    scoring.diagnose_model(spark, given.employees, given.model, given.output)


@_register_command("employees", "model", "output", "ids")
def score(spark: SparkSession, given: Options) -> None:
    """Write each employee's probabilities, engineered features, name and actual outcome."""
    scored_df = scoring.score_people(spark, given.employees, given.model, given.ids)
    Table(spark, given.output).replace(scored_df)


@_register_command("employees", "model", "output", "ids")
def explain(spark: SparkSession, given: Options) -> None:
    """Write the feature contributions to each employee's risk score from a saved forest."""
    contributions_df = scoring.explain_people(
        spark, given.employees, given.model, given.ids
    )
    Table(spark, given.output).replace(contributions_df)


@_register_command("model", "output")
def export_pipeline(spark: SparkSession, given: Options) -> None:
    """Export a saved model to the new directory OUTPUT, for use with PipelineModel.load."""
    as_pipeline(AttritionModel.load(spark, given.model)).save(given.output)


@_register_command("employees", "model")
def fit_scorecard(spark: SparkSession, given: Options) -> None:
    """Fit the scorecard weights and manager offsets to attrition labels, and save them."""
    refit_scorecard(spark, given.employees, given.model)


@_register_command("employees", "model", "output")
def apply_scorecard(spark: SparkSession, given: Options) -> None:
    """Score all employees with a saved scorecard and write the results."""
    Table(spark, given.output).replace(
        score_with_scorecard(spark, given.employees, given.model)
    )


@_register_command("employees", "scores", "updates", "output")
def review_outcomes(spark: SparkSession, given: Options) -> None:
    """Write the number of subsequent leavers captured by each department's risk deciles."""
    scored_df = with_scores(
        load_employees(spark, given.employees), load_scores(spark, given.scores)
    )
    deciles_df = outcomes_by_decile(scored_df, spark.read.parquet(given.updates))
    Table(spark, given.output).replace(deciles_df)


@_register_command("name", "tables", "output")
def query(spark: SparkSession, given: Options) -> None:
    """Run a predefined query, such as cohort_retention, and write the result."""
    Table(spark, given.output).replace(all_queries()[given.name](spark, given.tables))


@_register_command("updates", "stores")
def purge(spark: SparkSession, given: Options) -> None:
    """Purge erased employees from stores; if paths need manual deletion, print them and fail."""
    results = purge_erased(
        spark, spark.read.parquet(given.updates), given.stores
    ).values()
    if remaining_paths := [
        path for result in results for path in result.left_to_remove
    ]:
        print(*remaining_paths, sep="\n")
        raise IncompleteErasureError(
            f"{len(remaining_paths)} folder(s) of earlier runs may still name them"
        )


@_register_command("store")
def superseded(spark: SparkSession, given: Options) -> None:
    """Print a store's superseded directories, which are no longer read."""
    for path in Store(spark, given.store).superseded():
        print(path)


@_register_command("lines", "output", "interval")
def stream_ingest(spark: SparkSession, given: Options) -> None:
    """Ingest Parquet files of raw lines as they arrive."""
    lines_df = stream_parquet(spark, given.lines, EMPLOYEE_LINES_SCHEMA)
    LineIngest(spark, given.output).start(lines_df, given.interval).awaitTermination()


@_register_command("updates", "output", "interval")
def stream_activity(spark: SparkSession, given: Options) -> None:
    """Maintain daily counts from the update stream."""
    updates_df = stream_parquet(spark, given.updates, EMPLOYEE_UPDATES_SCHEMA)
    UpdateActivity(spark, given.output).start(
        updates_df, given.interval
    ).awaitTermination()


@_register_command("employees", "updates", "output", "interval")
def stream_directory(spark: SparkSession, given: Options) -> None:
    """Maintain the employee directory from the update stream."""
    _run_update_stream(spark, given, LiveDirectory(spark, given.output))


@_register_command("employees", "updates", "output", "interval")
def stream_headcount(spark: SparkSession, given: Options) -> None:
    """Maintain the monthly headcount chart from the update stream."""
    _run_update_stream(spark, given, LiveHeadcount(spark, given.output))


@_register_command("employees", "updates", "offsets", "output", "limit", "interval")
def stream_watchlist(spark: SparkSession, given: Options) -> None:
    """Maintain a watchlist of each department's highest-risk employees, using the scorecard."""
    offsets_df = spark.read.parquet(given.offsets)
    _run_update_stream(
        spark, given, RiskWatchlist(spark, given.output, offsets_df, given.limit)
    )


@_register_command("joiners", "model", "output", "interval")
def stream_scores(spark: SparkSession, given: Options) -> None:
    """Score new joiners with a saved model as they arrive."""
    joiners_df = stream_parquet(spark, given.joiners, NEW_JOINERS_SCHEMA)
    job = JoinerScoring(spark, given.output, given.model)
    job.start(joiners_df, given.interval).awaitTermination()


def _run_update_stream(
    spark: SparkSession,
    given: Options,
    job: LiveDirectory | LiveHeadcount | RiskWatchlist,
) -> None:
    updates_df = stream_parquet(spark, given.updates, EMPLOYEE_UPDATES_SCHEMA)
    job.start(
        load_employees(spark, given.employees), updates_df, given.interval
    ).awaitTermination()


def _build_families(given: Options) -> list[Family]:
    return [
        FAMILIES[name].scaled(given.tree_scale, given.depth_scale)
        for name in given.families
    ]


def _build_settings(given: Options) -> Settings:
    return replace(FAMILIES[given.family].defaults, **given.settings)


def _build_preprocessing_config(given: Options) -> Recipe:
    return Recipe(given.fill, given.formulas)


def _build_search_budget(given: Options) -> Budget:
    return Budget(given.candidates, given.rounds, given.folds)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            kwargs = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in kwargs, **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(get_session(f"rosterlens {args.command}"), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
