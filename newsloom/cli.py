"""Command-line interface with one subcommand per job and options generated from the job's parameters."""

import argparse
import dataclasses
import inspect
import logging
import sys
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newsloom.errors import InvalidInputError, NewsloomError
from newsloom.jobs import (
    collection,
    corpus,
    encoders,
    english,
    fetching,
    languages,
    links,
    multilingual,
    reports,
    retraining,
    reviews,
    selection,
    study,
    terms,
    topics,
    training_sets,
    updates,
    warehouse,
    years,
)
from newsloom.queries import all_queries
from newsloom.session import build_session
from newsloom.sources.tables import write_table
from newsloom.streaming.collection import ingest_feeds, track_search_coverage
from newsloom.streaming.links import check_arriving_links, track_link_health
from newsloom.streaming.topics import count_topics, take_corrections

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def query(
    spark: SparkSession, name: str, data: str, target: str | None = None
) -> DataFrame:
    """Run a predefined query on a directory of standard tables and write the result to `target` if given."""
    available_queries = all_queries()
    if name not in available_queries:
        raise InvalidInputError(
            f"Unknown query {name!r}; choose among {', '.join(sorted(available_queries))}"
        )
    result = available_queries[name](spark, data)
    return write_table(result, target) if target else result


COMMANDS = (
    fetching.download_sources,
    fetching.fetch_search_responses,
    fetching.fetch_feeds,
    collection.collect_corpus,
    collection.resume_collection,
    collection.merge_collection_runs,
    corpus.convert_articles,
    warehouse.store_in_warehouse,
    warehouse.export_dropped_articles,
    warehouse.export_disputed_articles,
    links.check_links,
    links.keep_reachable_articles,
    languages.annotate_languages,
    languages.export_by_language,
    years.learn_date_formats,
    years.infer_years,
    corpus.finish_corpus,
    terms.shortlist_terms,
    terms.compare_terms,
    selection.choose_topic_count,
    topics.discover_topics,
    topics.name_topics,
    topics.assign_corrected_topics,
    multilingual.label_multilingual,
    multilingual.report_relabelling,
    multilingual.report_training,
    multilingual.cross_validate_classifier,
    multilingual.sweep_keyword_threshold,
    multilingual.train_classifier,
    multilingual.classify_articles,
    updates.train_pipeline,
    selection.tune_classifier,
    updates.label_new_articles,
    english.label_english,
    reviews.apply_corrections,
    reviews.merge_reviews,
    retraining.retrain_on_reviews,
    training_sets.prepare_training_set,
    training_sets.prepare_english_training_set,
    encoders.train_encoder_head,
    encoders.score_articles,
    encoders.score_long_articles,
    reports.report_collection,
    reports.report_confidence,
    reports.evaluate_scores,
    reports.compare_corpora,
    study.run_topic_study,
    ingest_feeds,
    track_search_coverage,
    check_arriving_links,
    track_link_health,
    count_topics,
    take_corrections,
    query,
)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _get_argparse_kwargs(annotation: object) -> dict | None:
    """Return the `add_argument` kwargs for a type annotation, or None if the CLI does not support the type."""
    is_union = typing.get_origin(annotation) in (typing.Union, types.UnionType)
    arg_types = typing.get_args(annotation) if is_union else (annotation,)
    for arg_type in arg_types:
        if typing.get_origin(arg_type) is Sequence:
            return {"nargs": "+", "type": _PARSERS[typing.get_args(arg_type)[0]]}
    if bool in arg_types:
        return {"action": argparse.BooleanOptionalAction}
    return next(
        (
            {"type": _PARSERS[arg_type]}
            for arg_type in arg_types
            if arg_type in _PARSERS
        ),
        None,
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    if dataclasses.is_dataclass(annotation):
        for field in dataclasses.fields(annotation):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    elif kwargs := _get_argparse_kwargs(annotation):
        if default is inspect.Parameter.empty:
            kwargs["required"] = True
        elif default is not None:
            kwargs |= {"default": default, "help": "default: %(default)s"}
        parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _build_argument(parameter: inspect.Parameter, options: dict) -> object:
    if not dataclasses.is_dataclass(parameter.annotation):
        return options[parameter.name]
    field_names = [
        field.name
        for field in dataclasses.fields(parameter.annotation)
        if field.name in options
    ]
    return dataclasses.replace(
        parameter.default, **{name: options[name] for name in field_names}
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="newsloom", description="Spark jobs for multilingual news corpora."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of where spark-submit says",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=10,
        help="how many result rows to print (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("newsloom").setLevel(logging.INFO)
    try:
        kwargs = {
            parameter.name: _build_argument(parameter, vars(options))
            for parameter in _get_job_parameters(options.job)
        }
        result = options.job(
            SparkSession.getActiveSession() or build_session(options.local_cores),
            **kwargs,
        )
    except NewsloomError as error:
        print(f"newsloom: {error}", file=sys.stderr)
        return 1
    if result is not None and options.show:
        result.show(options.show)
    return 0
