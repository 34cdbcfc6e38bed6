"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from patronlens.plans import (
    balancing,
    bayes_models,
    classification,
    cleaning,
    exploration,
    feature_studies,
    ingestion,
    onboarding,
    preparation,
    segmentation,
    study,
    trees,
)
from patronlens.plans.reports import write_report
from patronlens.runtime.session import get_session
from patronlens.streaming import income, monitoring, segments
from patronlens.streaming.feeds import Pace
from patronlens.streaming.ingestion import load_export_feed

Job = Callable[..., DataFrame]

JOBS = (
    ingestion.load_exports,
    ingestion.apply_updates,
    exploration.write_profile,
    cleaning.screen_outliers,
    cleaning.separate_outliers,
    cleaning.code_categories,
    cleaning.prune_columns,
    preparation.prepare_customers,
    preparation.prepare_any_table,
    preparation.prepare_arrivals,
    balancing.export_balanced,
    balancing.split_customers,
    classification.classify_income,
    classification.compare_income_classifiers,
    bayes_models.report_income_predictability,
    trees.train_forest,
    trees.score_customers,
    trees.measure_optimism,
    segmentation.segment_customers,
    segmentation.segment_raw_customers,
    segmentation.compare_segmentations,
    segmentation.report_segment_buying,
    segmentation.build_segment_hierarchy,
    feature_studies.weigh_dropped_columns,
    onboarding.learn_customer_models,
    onboarding.score_raw_customers,
    onboarding.score_new_customers,
    study.run_study,
    write_report,
    load_export_feed,
    income.score_income_feed,
    income.train_on_feed,
    monitoring.monitor_models,
    monitoring.monitor_drift,
    monitoring.alert_on_outliers,
    segments.track_membership,
    segments.track_centers,
)


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Job] = JOBS,
    program: str = "patronlens",
) -> None:
    """Parse the arguments, run the selected job and show the first rows of its result."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job = options.pop("job")
    n_preview_rows = options.pop("show")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    if "pace" in inspect.signature(job).parameters:
        options["pace"] = Pace(
            **{field.name: options.pop(field.name) for field in fields(Pace)}
        )
    result_df = job(get_session(f"patronlens {job.__name__}", spark_conf), **options)
    if n_preview_rows:
        result_df.show(n_preview_rows)


def build_parser(jobs: Sequence[Job], program: str) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog=program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print; default: 20",
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame | Pace]
) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        flag = "--" + name.removesuffix("_path").replace("_", "-")
        arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        if arg_type is Pace:
            _add_options(parser, Pace)
        elif arg_type is bool:
            parser.add_argument(flag, dest=name, action="store_true")
        elif get_origin(parameter.annotation) is Sequence:
            parser.add_argument(
                flag, dest=name, type=arg_type, nargs="+", default=parameter.default
            )
        elif parameter.default is not parameter.empty:
            parser.add_argument(
                flag,
                dest=name,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
        elif name != "spark":
            parser.add_argument(flag, dest=name, type=arg_type, required=True)
