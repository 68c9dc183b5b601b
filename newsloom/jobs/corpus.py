"""Pipeline from merged raw articles to the final corpus, plus file format conversion."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from newsloom.errors import InvalidInputError, MissingInputError
from newsloom.operators.cleaning import clean_articles
from newsloom.operators.keywords import label_by_own_keywords
from newsloom.operators.languages import annotate_language
from newsloom.operators.links import keep_reachable
from newsloom.operators.years import infer_year
from newsloom.plans.sizing import ensure_parallelism
from newsloom.sources import files
from newsloom.sources.files import Paths
from newsloom.sources.lookups import Languages, Taxonomy
from newsloom.sources.schemas import require_columns
from newsloom.sources.tables import read_articles, read_table, write_table


class _Stage(NamedTuple):
    required: Sequence[str]
    apply: Callable[[DataFrame], DataFrame]


def finish_corpus(
    spark: SparkSession,
    articles: Paths,
    link_results: str,
    languages: str,
    topics: str,
    output: str,
    resume_after: str | None = None,
    more_date_spellings: bool = False,
) -> DataFrame:
    """Clean articles, detect languages, drop dead links, label by keywords and infer years.

    Each stage (`clean`, `annotated`, `reachable`, `labelled`, `finished`) writes its output to
    `<stage>.parquet`. `resume_after` names a completed stage to resume from. `more_date_spellings`
    has the same meaning as in `infer-years`.
    """
    stages = {
        "clean": _Stage(
            ["title", "published_at"],
            partial(clean_articles, more_spellings=more_date_spellings),
        ),
        "annotated": _Stage(
            ["title"],
            partial(annotate_language, languages=Languages.read(spark, languages)),
        ),
        "reachable": _Stage(
            ["url"],
            partial(keep_reachable, checks=read_table(spark, link_results, ["url"])),
        ),
        "labelled": _Stage(
            ["title", "language_code"],
            partial(
                label_by_own_keywords,
                taxonomy=Taxonomy.read(spark, topics),
                language_col="language_code",
            ),
        ),
        "finished": _Stage(
            ["published_at"], partial(infer_year, date_col="published_at")
        ),
    }
    pending_stages = list(stages)
    if resume_after is not None:
        if resume_after not in stages:
            raise InvalidInputError(
                f"Unknown stage {resume_after!r}; choose among {pending_stages}"
            )
        articles = f"{output}/{resume_after}.parquet"
        if not files.exists(spark, f"{articles}/_SUCCESS"):
            raise MissingInputError(
                f"The stage {resume_after!r} has no complete output at {articles}"
            )
        pending_stages = pending_stages[pending_stages.index(resume_after) + 1 :]

    corpus = read_articles(spark, articles)
    for name in pending_stages:
        validated = require_columns(
            corpus, stages[name].required, f"The input of the stage {name!r}"
        )
        corpus = write_table(stages[name].apply(validated), f"{output}/{name}.parquet")
    return corpus


def convert_articles(
    spark: SparkSession,
    articles: Paths,
    target: str,
    required: Sequence[str] = ("title",),
) -> DataFrame:
    """Copy an article table to a CSV or Parquet `target`, overwriting existing output, and read it back."""
    return write_table(
        ensure_parallelism(read_articles(spark, articles, required)), target
    )
