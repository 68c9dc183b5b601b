"""Language identification using prediction by partial matching (PPM).

Each language model is a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed. Each longer context costs an escape, weighted by its number of
distinct successors (method C), and excludes those successors from shorter contexts. The counts are
static, so a text's code length is exact and independent of all other texts. The predicted language
is the one with the shortest code length.

A tree node is a byte n-gram, packed into an integer with a leading 1 as a sentinel. Texts are
left-padded with 0xFF bytes, which never occur in UTF-8.

Counts are never pruned. Models too large to ship to every task stay in a DataFrame and produce the
same code lengths.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.functions.literals import literal, lookup
from newsloom.llm.batches import split_batches_by_size, iter_text_chunks
from newsloom.llm.corpus import collect_largest, stage, text_or_empty
from newsloom.llm.ragged import Ragged, cut, find, lengths_to_offsets, iter_chunk_slices
from newsloom.plans.joins import skew_aware_join
from newsloom.plans.sizing import collect_small, ensure_parallelism

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
MAX_ORDER = 6

_SPAN_BYTES = 1 << 21
_ROOT = 1
_N_FOLDS = 5
_PREDICTION_SCHEMA = "lang_pred string, score double, bits double"
# Roughly the cost of two unseen bytes, which should not be enough to reject a short text.
_SPARE_BITS = 32


@dataclass(frozen=True)
class ContextTree:
    """PPM context tree for one language, stored as sorted nodes with per-node statistics.

    `followers` and `n_distinct` are a node's total and distinct successor counts. `excluded` counts those
    successors in the next shorter context. Each statistics array ends in a 0 sentinel for missing nodes.
    """

    nodes: np.ndarray
    counts: np.ndarray
    followers: np.ndarray
    n_distinct: np.ndarray
    excluded: np.ndarray

    @classmethod
    def from_counts(cls, nodes: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from n-gram counts. `nodes` must include every suffix of each n-gram."""
        return _TreeShape.of(nodes).tree(counts)

    def bits(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of the last byte of each n-gram of `order + 1` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_counts = np.zeros(len(ngrams))
        for n_bytes in range(order + 1, 0, -1):
            node = _get_suffix_nodes(ngrams[pending], n_bytes)
            count = self.counts[find(self.nodes, node)]
            context = find(self.nodes, node >> 8)
            total = self.followers[context] - excluded_counts
            escapes = self.n_distinct[context]
            weight = np.where(count > 0, count, escapes)
            # Escaping costs no bits if the context is unseen or all of its successors are excluded.
            bits[pending] += np.log2(
                np.divide(
                    total + escapes, weight, out=np.ones(len(node)), where=total > 0
                )
            )
            pending = pending[count == 0]
            excluded_counts = self.excluded[context[count == 0]]
        bits[pending] += np.log2(
            256 - self.n_distinct[find(self.nodes, np.array([_ROOT]))]
        )
        return bits


@dataclass(frozen=True)
class _TreeShape:
    """Count-independent tree structure: the nodes, and each n-gram's node, context and backoff suffix indices."""

    nodes: np.ndarray
    own: np.ndarray
    context: np.ndarray
    shorter: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray) -> "_TreeShape":
        nodes = np.union1d(ngrams, ngrams >> 8)
        n_bytes = (
            np.searchsorted(1 << 8 * np.arange(MAX_ORDER + 2), ngrams, "right") - 1
        )
        lookup_keys = (ngrams, ngrams >> 8, _get_suffix_nodes(ngrams, n_bytes - 1))
        return cls(nodes, *(find(nodes, keys).astype(np.int32) for keys in lookup_keys))

    def tree(self, counts: np.ndarray) -> ContextTree:
        """Build a tree with the given n-gram counts, treating a count of 0 as unseen."""
        size, is_seen = len(self.nodes) + 1, counts > 0
        freqs = np.bincount(self.own, counts, size)
        sums = (
            np.bincount(self.context, weights, size)
            for weights in (counts, is_seen, freqs[self.shorter] * is_seen)
        )
        return ContextTree(self.nodes, freqs, *sums)


@dataclass(frozen=True)
class LanguageModels:
    """In-memory context trees for all trained languages, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    @property
    def names(self) -> list[str]:
        """Names of the trained languages."""
        return list(self.trees)

    def code_lengths(self, texts: Ragged) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        totals = np.zeros((len(texts), len(self.trees)))
        for rows, offsets, ngrams in _iter_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for column, tree in zip(totals.T, self.trees.values()):
                bits = tree.bits(encoded.dictionary.to_numpy(), self.order)
                np.add.at(column, rows, np.add.reduceat(bits[indices], offsets[:-1]))
        return totals

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred`, `score` (posterior under a uniform prior) and `bits` (code length).

        Ties resolve to the first language. Texts that are null or have no letters get `und` with score 0
        and null bits, as do all texts if no languages were trained.
        """

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def best_language(texts: pa.Array) -> pa.Array:
            return self.best(texts)

        return best_language(F.when(_has_letter(text), text))

    def best(self, texts: pa.Array) -> pa.StructArray:
        """Compute `predict` results for an Arrow batch. Texts without letters must already be null."""
        names = np.array([*self.trees, UNDETERMINED])
        is_undetermined = texts.is_null().to_numpy(zero_copy_only=False) | (
            not self.trees
        )
        lengths = np.zeros((len(texts), 1))
        if not is_undetermined.all():
            lengths = np.vstack(
                [
                    self.code_lengths(chunk)
                    for chunk in iter_text_chunks(texts, _SPAN_BYTES)
                ]
            )
        min_bits = lengths.min(axis=1)
        columns = {
            "lang_pred": pa.array(
                names[np.where(is_undetermined, -1, lengths.argmin(axis=1))],
                pa.string(),
            ),
            "score": np.where(
                is_undetermined,
                0.0,
                1 / np.exp2(min_bits[:, None] - lengths).sum(axis=1),
            ),
            "bits": pa.array(min_bits, mask=is_undetermined),
        }
        return pa.record_batch(columns).to_struct_array()

    def with_best(self, docs: DataFrame) -> DataFrame:
        """Return each input row as a `row` struct, with its language prediction in `best`."""
        return ensure_parallelism(docs).select(
            F.struct("*").alias("row"),
            self.predict(F.col("text").cast("string")).alias("best"),
        )


@dataclass(frozen=True)
class LanguageCounts:
    """Models of any size, stored as a DataFrame of `language` (an index into `names`), `node` and `n`.

    Up to `max_prices` code lengths for the most frequent n-grams are shipped to each task. The rest are
    looked up with a join, so the limit affects only how the work is divided, not the results.
    """

    order: int
    names: list[str]
    counts: DataFrame
    max_prices: int

    def with_best(self, docs: DataFrame) -> DataFrame:
        """Return the same output as `LanguageModels.with_best`."""
        rows = ensure_parallelism(docs).select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")
        )
        rows = stage(rows, "numbered-rows")
        texts = rows.select(
            "id", F.col("row.text").cast("string").alias("text")
        ).filter(_has_letter(F.col("text")))
        lengths = F.col("lengths")
        min_bits = F.col("least")
        scored = self._code_lengths(texts).withColumn("least", F.array_min(lengths))
        name = F.get(
            F.lit(self.names), F.array_position(lengths, min_bits).cast("int") - 1
        )
        normalizer = F.aggregate(
            lengths, F.lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
        )
        prediction = F.struct(
            F.coalesce(name, F.lit(UNDETERMINED)).alias("lang_pred"),
            F.coalesce(1 / normalizer, F.lit(0.0)).alias("score"),
            min_bits.alias("bits"),
        )
        return rows.join(scored, "id", "left").select("row", prediction.alias("best"))

    def _code_lengths(self, texts: DataFrame) -> DataFrame:
        """Return each text's `id` and `lengths`, an array of its code length in each language."""
        order, n_languages = self.order, len(self.names)
        costs = stage(self._prices(texts), "gram-prices")
        frequent = collect_largest(
            costs, F.col("uses"), self.max_prices // n_languages
        ).sort_by("gram")
        frequent_ngrams = frequent["gram"].to_numpy()
        frequent_bits = (
            frequent["bits"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_languages)
        )

        def score_frequent_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches, "text"):
                for rows, offsets, ngrams in _iter_ngrams(
                    Ragged.from_binary(batch["text"]), order
                ):
                    encoded = pa.array(ngrams).dictionary_encode()
                    idx = find(frequent_ngrams, encoded.dictionary.to_numpy())[
                        encoded.indices.to_numpy()
                    ]
                    sums = [
                        np.add.reduceat(np.append(bits, 0)[idx], offsets[:-1])
                        for bits in frequent_bits.T
                    ]
                    partial_bits = Ragged(
                        np.column_stack(sums).ravel(),
                        n_languages * np.arange(len(offsets)),
                    )
                    rare = Ragged(ngrams[idx < 0], lengths_to_offsets(idx < 0)[offsets])
                    columns = {
                        "id": batch["id"].take(rows),
                        "bits": partial_bits.to_lists(),
                        "rare": rare.to_lists(),
                    }
                    yield pa.record_batch(columns)

        chunks = stage(
            texts.mapInArrow(
                score_frequent_ngrams, "id long, bits array<double>, rare array<long>"
            ),
            "priced-pieces",
        )
        rare = (
            chunks.select("id", F.explode("rare").alias("gram"))
            .groupBy("id", "gram")
            .count()
        )
        partials = (
            rare.join(costs, "gram")
            .select("id", "bits", "count")
            .union(chunks.select("id", "bits", F.lit(1)))
        )
        sums = [F.sum(F.col("count") * F.col("bits")[i]) for i in range(n_languages)]
        return stage(
            partials.groupBy("id").agg(F.array(*sums).alias("lengths")), "code-lengths"
        )

    def _prices(self, texts: DataFrame) -> DataFrame:
        """Return each distinct `gram` in the texts with its frequency (`uses`) and per-language cost (`bits`).

        Every non-empty context of a byte ends in the preceding byte, so a task needs only that branch
        of one language's tree, plus the unigram counts.
        """
        order = self.order

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, _, ngrams in _iter_ngrams(
                    Ragged.from_binary(batch["text"]), order
                ):
                    yield pa.record_batch(
                        pa.array(ngrams).value_counts().flatten(), ["gram", "uses"]
                    )

        def score_ngrams(queries: pa.Table, branch: pa.Table) -> pa.Table:
            tree = ContextTree.from_counts(
                branch["node"].to_numpy(), branch["n"].to_numpy()
            )
            bits = pa.array(tree.bits(queries["gram"].to_numpy(), order))
            return queries.select(["gram", "uses", "language"]).append_column(
                "bits", bits
            )

        def get_previous_byte(column: str) -> Column:
            return F.shiftright(column, 8).bitwiseAND(0xFF)

        def make_range(stop: int) -> Column:
            return F.sequence(F.lit(0).cast("long"), F.lit(stop - 1))

        ngrams = (
            texts.mapInArrow(count_ngrams, "gram long, uses long")
            .groupBy("gram")
            .agg(F.sum("uses").alias("uses"))
        )
        queries = ngrams.withColumns(
            {
                "branch": get_previous_byte("gram"),
                "language": F.explode(make_range(len(self.names))),
            }
        )
        branch_keys = F.when(
            F.shiftright("node", 8) == _ROOT, make_range(256)
        ).otherwise(F.array(get_previous_byte("node")))
        branches = self.counts.withColumn("branch", F.explode(branch_keys))
        cogrouped = queries.groupBy("language", "branch").cogroup(
            branches.groupBy("language", "branch")
        )
        scored = cogrouped.applyInArrow(
            score_ngrams, "gram long, uses long, language long, bits double"
        )
        sorted_costs = F.sort_array(F.collect_list(F.struct("language", "bits")))
        return scored.groupBy("gram", "uses").agg(sorted_costs["bits"].alias("bits"))


Models = LanguageModels | LanguageCounts


def fit_languages(
    docs: DataFrame, order: int = 3, max_nodes: int = 1_000_000
) -> Models:
    """Fit PPM models with contexts of up to `order` bytes on all rows that have a `text` and a `lang`.

    Models with up to `max_nodes` n-grams in total are held in memory and larger ones stay in a DataFrame;
    the results are the same. Duplicate rows are all counted, and rows labelled `und` are ignored.
    """
    names, counts = _count_ngrams_by_language(_filter_labelled(docs), order, F.lit(0))
    return _build_models(names, counts.drop("fold"), order, max_nodes)


def identify_languages(docs: DataFrame, models: Models) -> DataFrame:
    """Add or replace `lang_pred`, `score` and `bits`, computed from each row's full `text`.

    Duplicate rows are preserved, and empty input gives empty output. Texts that are null or have no
    letters get `und`. Letters are defined by the JVM's Unicode version, which is 13 for Java 17.
    """
    return models.with_best(docs.drop("lang_pred", "score", "bits")).select(
        "row.*", "best.*"
    )


def keep_identified(
    docs: DataFrame,
    models: Models,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows, unchanged, whose text is confidently identified as a trained language.

    A row is dropped if its text is null or has no letters, or if its prediction scores below `min_score`
    or exceeds `max_bits_per_byte`. If no languages were trained, all texts with a letter are kept.
    """
    if not models.names:
        return docs.filter(_has_letter(text_or_empty()))
    within_limit = F.col("best.bits") <= max_bits_per_byte * F.octet_length("row.text")
    return (
        models.with_best(docs)
        .filter((F.col("best.score") >= min_score) & within_limit)
        .select("row.*")
    )


def drop_unidentified(
    docs: DataFrame,
    min_score: float = 0.5,
    max_ratio: float = 1.75,
    order: int = 3,
    max_nodes: int = 1_000_000,
) -> DataFrame:
    """Filter like `keep_identified`, using models trained on the input's own `lang` labels.

    Texts are hashed into folds and scored out of fold, so neither a text nor its exact duplicates leak
    into the model that scores it. A text may cost `max_ratio` times the baseline of its labelled or
    predicted language, capped at 8 bits per byte, plus a small margin. A low-resource language's small tree
    gives the shortest code for any noise, so the baseline of a language other than the text's label is capped
    at the corpus baseline. Duplicate rows are kept or dropped together, and empty input gives empty output.
    """
    text = text_or_empty()
    lang = F.col("lang").cast("string")
    fold = F.pmod(F.xxhash64(text), F.lit(_N_FOLDS))
    key = F.array(F.xxhash64(text), F.xxhash64(lang, text)).alias("key")
    names, counts = _count_ngrams_by_language(
        _filter_labelled(docs).filter(_has_letter(text)), order, fold
    )
    if not names:
        return docs.filter(_has_letter(text))
    texts = docs.select(
        key,
        lang.alias("lang"),
        F.octet_length(text).alias("size"),
        fold.alias("fold"),
        "text",
    )
    predicted = _predict_out_of_fold(texts, names, counts, order, max_nodes)
    scored = stage(
        predicted.select("row.key", "row.lang", "row.size", "best"), "held-out-scores"
    )

    rates = dict.fromkeys([None, *names], 8.0) | _compute_baseline_bits_per_byte(scored)
    corpus_rate = F.lit(rates.pop(None))
    baseline = F.greatest(
        lookup("lang", rates, "double"),
        F.least(lookup("best.lang_pred", rates, "double"), corpus_rate),
    )
    max_bits = F.least(max_ratio * baseline, F.lit(8.0)) * F.col("size") + _SPARE_BITS
    is_identified = (F.col("best.score") >= min_score) & (
        F.col("best.bits") <= max_bits
    )
    rejected = stage(
        scored.filter(~is_identified.eqNullSafe(True)).select("key").distinct(),
        "rejected-texts",
    )
    rows = docs.select(key, "doc_id", F.struct("*").alias("row"))
    return skew_aware_join(rows, rejected, "key", "left_anti", id_col="doc_id").select(
        "row.*"
    )


def _predict_out_of_fold(
    texts: DataFrame, names: list[str], counts: DataFrame, order: int, max_nodes: int
) -> DataFrame:
    """Predict like `with_best`, excluding counts from each row's `fold`. Takes one pass if the trees fit in memory."""
    train_counts = [
        F.sum(F.when(F.col("fold") != k, F.col("n")).otherwise(0)).alias(f"n{k}")
        for k in range(_N_FOLDS)
    ]
    totals = stage(
        counts.groupBy("language", "node").agg(*train_counts), "held-out-counts"
    )
    if totals.count() > max_nodes:
        tables = (
            totals.select("language", "node", F.col(f"n{k}").alias("n"))
            for k in range(_N_FOLDS)
        )
        models = (
            LanguageCounts(order, names, table.filter(F.col("n") > 0), max_nodes)
            for table in tables
        )
        predictions = (
            model.with_best(texts.filter(F.col("fold") == k))
            for k, model in enumerate(models)
        )
        return reduce(DataFrame.union, predictions)

    language, nodes, *fold_counts = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    fold_counts = np.array(
        fold_counts, np.min_scalar_type(max(map(np.max, fold_counts)))
    )
    shapes = {
        name: (_TreeShape.of(nodes[language == i]), fold_counts[:, language == i])
        for i, name in enumerate(names)
    }

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_held_out(batch: pa.Array, folds: pa.Array) -> pa.Array:
        folds, predictions = folds.to_numpy(), []
        for k in np.unique(folds):
            model = LanguageModels(
                order, {name: shape.tree(n[k]) for name, (shape, n) in shapes.items()}
            )
            predictions.append(model.best(batch.filter(folds == k)))
        return pa.concat_arrays(predictions).take(
            np.argsort(np.argsort(folds, kind="stable"))
        )

    valid_text = F.when(_has_letter(text_or_empty()), text_or_empty())
    return ensure_parallelism(texts).select(
        F.struct("*").alias("row"), predict_held_out(valid_text, "fold").alias("best")
    )


def _compute_baseline_bits_per_byte(scored: DataFrame) -> dict[str | None, float]:
    """Return the 75th percentile of bits per byte over distinct texts whose prediction matches their label.

    Results are keyed by language, with the corpus-wide value under None. The percentile reflects clean
    text as long as under 25% of texts are noise and under 75% are near-duplicates.
    """
    matched = scored.filter(
        (F.col("best.lang_pred") == F.col("lang")) & F.col("best.bits").isNotNull()
    )
    # Round to limit the number of distinct values the exact percentile holds in memory.
    rate = F.round(F.min(F.col("best.bits") / F.col("size")), 2).alias("rate")
    rates = (
        matched.groupBy("lang", "key")
        .agg(rate)
        .rollup("lang")
        .agg(F.percentile("rate", 0.75))
    )
    return dict(collect_small(rates, "languages", MAX_LANGUAGES + 1))


def _filter_labelled(docs: DataFrame) -> DataFrame:
    texts = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    return texts.filter((F.col("lang") != UNDETERMINED) & (F.col("text") != ""))


def _count_ngrams_by_language(
    labelled: DataFrame, order: int, fold: Column
) -> tuple[list[str], DataFrame]:
    """Return the sorted language labels and a DataFrame of `language` (label index), `fold`, `node` and `n`."""
    if not 0 <= order <= MAX_ORDER:
        raise InvalidInputError(f"The order must be between 0 and {MAX_ORDER}")
    names = sorted(
        name
        for (name,) in collect_small(
            labelled.select("lang").distinct(), "languages", MAX_LANGUAGES
        )
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["language"].to_numpy()
            folds = batch["fold"].to_numpy()
            for language_id, fold_id in np.unique(
                np.column_stack([languages, folds]), axis=0
            ):
                texts = batch["text"].filter(
                    (languages == language_id) & (folds == fold_id)
                )
                nodes, counts = _count_nodes(Ragged.from_binary(texts), order)
                group_keys = {
                    "language": np.full(len(nodes), language_id),
                    "fold": np.full(len(nodes), fold_id),
                }
                yield pa.record_batch(group_keys | {"node": nodes, "n": counts})

    language = F.array_position(literal(names, "array<string>"), F.col("lang")) - 1
    texts = ensure_parallelism(labelled).select(
        language.alias("language"), fold.cast("long").alias("fold"), "text"
    )
    partial_counts = texts.mapInArrow(
        count_ngrams, "language long, fold long, node long, n long"
    )
    return names, stage(
        partial_counts.groupBy("language", "fold", "node").agg(F.sum("n").alias("n")),
        "context-counts",
    )


def _build_models(
    names: list[str], counts: DataFrame, order: int, max_nodes: int
) -> Models:
    if counts.count() > max_nodes:
        return LanguageCounts(order, names, counts, max_nodes)
    language, nodes, n = (column.to_numpy() for column in counts.toArrow().columns)
    trees = {
        name: ContextTree.from_counts(nodes[language == i], n[language == i])
        for i, name in enumerate(names)
    }
    return LanguageModels(order, trees)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _get_suffix_nodes(ngrams: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Return the node for the last `n_bytes` bytes of each n-gram."""
    sentinel = np.int64(1) << 8 * n_bytes
    return ngrams & (sentinel - 1) | sentinel


def _iter_ngrams(
    texts: Ragged, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, chunk offsets, n-grams) in bounded batches, with one n-gram of `order + 1` bytes per byte."""
    padded = np.insert(texts.values, np.repeat(texts.offsets[:-1], order), 0xFF)
    rows, starts, lengths = cut(texts.lengths, _SPAN_BYTES)
    starts = starts + texts.offsets[rows] + order * rows
    for batch in iter_chunk_slices(lengths, _SPAN_BYTES):
        data = padded[
            starts[batch.start] : starts[batch.stop - 1]
            + lengths[batch.stop - 1]
            + order
        ]
        ngrams = np.zeros(len(data) - order, np.int64)
        for shift in range(order + 1):
            ngrams <<= 8
            ngrams |= data[shift : shift + len(ngrams)]
        yield rows[batch], lengths_to_offsets(lengths[batch]), ngrams[
            data[order:] != 0xFF
        ]


def _count_nodes(texts: Ragged, order: int) -> tuple[np.ndarray, np.ndarray]:
    partial_counts = pa.concat_arrays(
        [pa.array(ngrams).value_counts() for _, _, ngrams in _iter_ngrams(texts, order)]
    )
    ngrams, counts = _sum_by_key(
        partial_counts.field("values").to_numpy(),
        partial_counts.field("counts").to_numpy(),
    )
    nodes = np.concatenate(
        [_get_suffix_nodes(ngrams, n_bytes) for n_bytes in range(1, order + 2)]
    )
    return _sum_by_key(nodes, np.tile(counts, order + 1))


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)
