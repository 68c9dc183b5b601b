"""Keyness analysis: the words and bigrams that distinguish two corpora (Monroe, Colaresi and Quinn, 2008).

Only terms that are frequent in at least one corpus are informative, and their number is bounded. A summary
of each corpus lists every potentially frequent term. Only these candidates are counted exactly in both
corpora, so the result matches a full count without shuffling the rare terms.
"""

from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.models.features import CLASSIFIER_VECTORIZER, Vectorizer
from newsloom.plans import frequent
from newsloom.plans.staging import run_concurrently

# Additive smoothing keeps the log odds finite when a term is missing from one corpus.
_PRIOR = 0.5


def distinctive_terms(
    corpora: Mapping[str, DataFrame],
    one_in: int = 10_000,
    vectorizer: Vectorizer = CLASSIFIER_VECTORIZER,
) -> DataFrame:
    """Score every `term` with a relative frequency of at least 1 / `one_in` in either of two named corpora.

    Each corpus is a single column of lower-cased texts. For each, the result has the exact count `n_<name>` and
    the rate `<name>_per_million`, which is null if the corpus has no terms. `log_odds_ratio` is positive for
    terms that are more frequent in the first corpus, and `z_score` is that ratio divided by its standard error.
    """
    if len(corpora) != 2:
        raise InvalidInputError("Terms are compared between exactly two corpora")
    spark = next(iter(corpora.values())).sparkSession
    count_terms = vectorizer.tally
    summaries = run_concurrently(
        spark,
        [
            partial(frequent.possibly_common, corpus, count_terms, one_in)
            for corpus in corpora.values()
        ],
    )
    candidates = pa.table(
        {
            "term": pa.concat_tables([summary.terms for summary in summaries])[
                "term"
            ].unique()
        }
    )
    count_tables = run_concurrently(
        spark,
        [
            partial(vectorizer.recount, corpus, candidates)
            for corpus in corpora.values()
        ],
    )

    counts = {
        f"n_{name}": table["occurrences"]
        for name, table in zip(corpora, count_tables, strict=True)
    }
    rates = []
    odds = []
    variance = F.lit(0.0)
    is_frequent = F.lit(False)
    for name, summary in zip(corpora, summaries, strict=True):
        n, total = F.col(f"n_{name}"), summary.n_total
        rates.append(F.try_divide(1e6 * n, F.lit(total)).alias(f"{name}_per_million"))
        odds.append((n + _PRIOR) / (total - n + _PRIOR))
        variance += 1 / (n + _PRIOR)
        is_frequent |= n * one_in >= max(total, 1)
    ratio = F.log(odds[0] / odds[1])
    frequent_terms = spark.createDataFrame(
        pa.table({"term": candidates["term"], **counts})
    ).filter(is_frequent)
    return frequent_terms.select(
        "*",
        *rates,
        ratio.alias("log_odds_ratio"),
        (ratio / F.sqrt(variance)).alias("z_score"),
    )
