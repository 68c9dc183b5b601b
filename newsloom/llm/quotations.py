"""Reconstruct conversation threads from quoted text, using only built-in Spark functions.

Messages have a `conv_id` (the mailing list, board or chat in which they can quote each other), a
`turn` (their order within it), a `role` and a `text`. Each leading `>` on a line adds one quote level.

Quotations are matched per sentence on lowercased letters and digits, so trimmed or rewrapped quotes
still match. Any earlier message that contains a sentence unquoted is a candidate source for it.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.binding import evaluate_once
from newsloom.llm.corpus import (
    deduplicate_by_id,
    aggregate_by_key,
    stage,
    text_or_empty,
)
from newsloom.plans.ranking import range_bucket, with_row_number, with_running_totals
from newsloom.plans.sizing import ensure_parallelism

TURN_TEMPLATE = "<|%s|>\n%s\n"

_MESSAGE_KEY = ["conv_id", "turn"]
# An attribution line such as "On Monday, Kim wrote:" is part of the quotation that follows it.
_ATTRIBUTION_PATTERN = r"(?md)^.*\bwrote:[ \t]*\n(?=\s*>)"
_QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
_QUOTED_LINE_PATTERN = r"(?md)^[ \t]*>.*\n?"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s|(?<=[。！？])"
# Messages and quotations with at most this many ambiguous sentences are matched by enumerating subsets.
_SUBSET_SENTENCES = 6
# Approximate quotations per salt block when joining a sentence to its sources for longer matches.
_BLOCK_QUOTATIONS = 1_024


def quote_passages(text: Column) -> Column:
    """Split text into paragraph structs of quote `level` (0 if unquoted) and `passage` (the joined lines)."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("words"),
        )

    def group_paragraphs(lines: Column) -> Column:
        def add_separator(line: Column, index: Column) -> Column:
            is_continuation = (F.get(lines, index - 1)["level"] == line["level"]) & (
                line["words"] != ""
            )
            return F.concat(
                F.when(is_continuation, " ").otherwise(
                    F.format_string("\n%d>", line["level"])
                ),
                line["words"],
            )

        return F.split(
            F.substr(F.array_join(F.transform(lines, add_separator), ""), F.lit(2)),
            "\n",
        )

    def parse_paragraph(paragraph: Column) -> Column:
        parts = F.split(paragraph, ">", 2)
        return F.struct(
            parts[0].cast("int").alias("level"), F.trim(parts[1]).alias("passage")
        )

    paragraphs = F.transform(
        evaluate_once(
            F.transform(F.split(_clean_message_lines(text), "\n"), parse_line),
            group_paragraphs,
        ),
        parse_paragraph,
    )
    return F.filter(paragraphs, lambda paragraph: paragraph["passage"] != "")


def strip_quotations(text: Column) -> Column:
    """Remove quoted lines and their attribution lines from a message."""
    unquoted = F.regexp_replace(
        F.regexp_replace(_clean_message_lines(text), _QUOTED_LINE_PATTERN, ""),
        r"\n{3,}",
        "\n\n",
    )
    return F.btrim(unquoted, F.lit(" \t\n"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Link each message to its parent and strip its quotations, returning `conv_id, turn, role, text, reply_to`.

    `reply_to` is the turn of the earlier message quoted at the shallowest level. Ties go to the most
    quoted message, then the latest. It is null if no earlier message is quoted or the text is null; null
    text becomes an empty string. Rows with a null `conv_id` or `turn` are dropped, and duplicate keys keep
    the first row by text and role. All sentences are matched regardless of text length. Other columns
    are ignored, and empty input returns no rows.
    """
    keyed = messages.dropna(subset=_MESSAGE_KEY).select(
        F.struct(*_MESSAGE_KEY).alias("key"), "role", "text"
    )
    deduplicated = ensure_parallelism(
        deduplicate_by_id(keyed, "key", "text", "role")
    ).select("key.*", "role", text_or_empty().alias("text"))
    passages = deduplicated.select(
        *_MESSAGE_KEY, F.inline(quote_passages(F.col("text")))
    )
    sentences = passages.select(
        *_MESSAGE_KEY,
        "level",
        F.explode(F.split("passage", _SENTENCE_END_PATTERN)).alias("sentence"),
    )
    normalised = sentences.withColumn(
        "words", F.regexp_replace(F.lower("sentence"), r"[^\p{L}\p{N}]+", "")
    )
    sentence_hashes = normalised.select(
        *_MESSAGE_KEY,
        "level",
        F.length("words").alias("size"),
        F.xxhash64("conv_id", "words").alias("hash"),
    )
    sentence_hashes = stage(sentence_hashes, "sentence-hashes").filter(
        F.col("size") > 0
    )

    parents = _find_reply_targets(sentence_hashes)
    return deduplicated.withColumn("text", strip_quotations(F.col("text"))).join(
        stage(parents, "replies"), _MESSAGE_KEY, "left"
    )


def order_replies(messages: DataFrame) -> DataFrame:
    """Add `thread` (the turn of the root message), `depth` and `position` to linked messages.

    Positions are zero-based per thread and ordered by depth, then turn, so replies follow their parents.
    Existing columns with these three names are replaced.
    """
    messages = messages.drop("thread", "depth", "position")
    threads = _find_threads(messages.select(*_MESSAGE_KEY, "reply_to"))
    # Use range buckets to spread the sort of a large thread across tasks, whether it is deep or wide.
    with_sort_key = threads.withColumn(
        "step", F.col("depth") - 1 / (range_bucket(threads, "turn") + 1)
    )
    ranked = with_row_number(
        with_sort_key,
        ["conv_id", "thread"],
        ["depth", "turn"],
        range_bucket(with_sort_key, "step"),
    )
    return messages.join(
        ranked.select(
            *_MESSAGE_KEY, "thread", "depth", (F.col("position") - 1).alias("position")
        ),
        _MESSAGE_KEY,
    )


def format_conversations(
    messages: DataFrame, max_turns: int = 256, template: str = TURN_TEMPLATE
) -> DataFrame:
    """Return `conv_id, thread, part, turns, chat`, with each thread's ordered messages as an array and a transcript.

    Threads longer than `max_turns` are split into parts. `template` is formatted with the role and text;
    a null role is rendered as `unknown`.
    """

    def format_turn(turn: Column) -> Column:
        return F.format_string(
            template, F.coalesce(turn["role"], F.lit("unknown")), turn["text"]
        )

    turns = F.sort_array(
        F.collect_list(
            F.struct("position", "turn", "reply_to", "depth", "role", "text")
        )
    )
    parts = messages.groupBy(
        "conv_id", "thread", F.floor(F.col("position") / max_turns).alias("part")
    )
    return parts.agg(turns.alias("turns")).withColumn(
        "chat", F.array_join(F.transform("turns", format_turn), "")
    )


def _clean_message_lines(text: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(text, r"\r\n?", "\n"), _ATTRIBUTION_PATTERN, ""
    )


def _find_reply_targets(sentence_hashes: DataFrame) -> DataFrame:
    """Choose each quoting message's `reply_to` from all earlier sources of the sentences it quotes."""
    uses = sentence_hashes.groupBy(*_MESSAGE_KEY, "level", "hash").agg(
        F.sum("size").alias("size")
    )
    sentence_key = ["conv_id", "hash"]
    sources, quotations = _split_sources_and_quotations(uses)

    message_window = Window.partitionBy(*_MESSAGE_KEY)
    quotations = quotations.withColumn("top", F.min("level").over(message_window))
    # Upper bound on a source's overlap with the quotation if it contains none of the rarer sentences.
    max_overlap = F.sum("size").over(
        message_window.orderBy(F.desc("n_writers"), "hash")
    )
    quotations = quotations.filter(F.col("level") == F.col("top")).withColumn(
        "reach", max_overlap
    )
    quotations = stage(
        quotations.withColumn("whole", F.sum("size").over(message_window)),
        "quoted-sentences",
    )

    def compute_overlap(candidates: DataFrame) -> DataFrame:
        pairs = candidates.select(*_MESSAGE_KEY, "original").distinct()
        shared_sentences = quotations.join(pairs, _MESSAGE_KEY).join(
            sources.drop("n_writers"), [*sentence_key, "original"]
        )
        return shared_sentences.groupBy(*_MESSAGE_KEY, "original", "whole").agg(
            F.sum("size").alias("held")
        )

    # Accept the rarest sentence's latest source if it covers the whole quotation, so boilerplate is seldom searched.
    rarest_sentences = quotations.filter(F.col("reach") == F.col("whole"))
    initial_matches = stage(
        compute_overlap(rarest_sentences.join(sources, [*sentence_key, "n_writers"])),
        "likely-originals",
    )
    ambiguous = stage(
        quotations.join(
            initial_matches.filter(F.col("held") < F.col("whole")).select(
                *_MESSAGE_KEY, "held"
            ),
            _MESSAGE_KEY,
        ),
        "in-doubt",
    )
    overlaps = initial_matches.drop("whole")
    if not ambiguous.isEmpty():
        candidate_sources = sources.join(
            ambiguous.select(*sentence_key).distinct(), sentence_key, "left_semi"
        )
        source_uses = candidate_sources.select(
            "conv_id", F.col("original").alias("turn"), F.lit(0).alias("level"), "hash"
        )
        combined_uses = source_uses.unionByName(ambiguous, allowMissingColumns=True)
        level_window = Window.partitionBy(*_MESSAGE_KEY, "level")
        summary_cols = {
            "is_short": F.count("*").over(level_window) <= _SUBSET_SENTENCES,
            "kind": F.bit_xor("hash").over(level_window),
        }
        combined_uses = stage(
            combined_uses.withColumns(summary_cols), "disputed-sentences"
        )
        overlaps = overlaps.union(
            _match_by_subsets(combined_uses.filter("is_short"))
        ).union(compute_overlap(_long_rivals(combined_uses)).drop("whole"))
    return overlaps.groupBy(*_MESSAGE_KEY).agg(
        F.max(F.struct("held", "original"))["original"].alias("reply_to")
    )


def _split_sources_and_quotations(uses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each hash's occurrences into sources (with their turn as `original`) and quotations.

    `n_writers` is a source's sequence number or, for a quotation, that of the latest earlier source.
    """
    is_source = F.col("level") == 0
    order_cols = ["turn", F.desc("level")]
    count_exprs = {"n_writers": is_source.cast("long")}
    uses = stage(
        with_running_totals(
            uses,
            ["conv_id", "hash"],
            order_cols,
            range_bucket(uses, "turn"),
            count_exprs,
        ),
        "hash-uses",
    )
    sources = uses.filter(is_source).select(
        "conv_id", "hash", "n_writers", F.col("turn").alias("original")
    )
    return sources, uses.filter(~is_source & (F.col("n_writers") > 0))


def _match_by_subsets(uses: DataFrame) -> DataFrame:
    """For each subset of a quotation's sentences, return its size as `held` and the latest `original` containing it.

    Boilerplate sentences have many sources, so this does one lookup per subset instead of joining to them all.
    """

    def reduce_field(combine: Callable[[Column, Column], Column], field: str) -> Column:
        values = F.col("subset")[field]
        return F.aggregate(
            values, F.lit(0).cast("long"), lambda acc, value: combine(acc, value)
        ).alias(field)

    sentence_lists = uses.groupBy(*_MESSAGE_KEY, "level").agg(
        F.collect_list(F.struct("hash", "size")).alias("sentences")
    )
    masks = F.sequence(
        F.lit(1), F.call_function("shiftleft", F.lit(1), F.size("sentences")) - 1
    )
    subset_expr = F.filter("sentences", lambda _, index: F.bit_get("mask", index) == 1)
    subsets = sentence_lists.withColumn("mask", F.explode(masks)).withColumn(
        "subset", subset_expr
    )
    subset_hashes = subsets.select(
        *_MESSAGE_KEY,
        "level",
        reduce_field(Column.bitwiseXOR, "hash"),
        reduce_field(operator.add, "size"),
    )
    sources, quotations = _split_sources_and_quotations(subset_hashes)
    return quotations.join(sources, ["conv_id", "hash", "n_writers"]).select(
        *_MESSAGE_KEY, "original", F.col("size").alias("held")
    )


def _long_rivals(uses: DataFrame) -> DataFrame:
    """Find earlier sources that could outrank a quotation's initial match, where either side has many sentences.

    Sources with the same ambiguous sentences share a `kind` and have equal overlap with any quotation.
    Only the latest of each group before the quotation is a candidate, regardless of the number of duplicates.
    """
    source_uses = uses.filter(F.col("level") == 0)
    source_groups = source_uses.groupBy("conv_id", "hash", "kind", "is_short").agg(
        F.min("turn").alias("since")
    )
    occurrence_cols = [*_MESSAGE_KEY, "level", F.col("kind").alias("hash")]
    candidates = _join_source_groups(
        uses.filter(F.col("reach") >= F.col("held")).drop("kind"), source_groups
    )
    group_uses = stage(
        source_uses.select(occurrence_cols)
        .union(candidates.select(occurrence_cols))
        .distinct(),
        "kind-uses",
    )
    sources, quotations = _split_sources_and_quotations(group_uses)
    return quotations.join(sources, ["conv_id", "hash", "n_writers"])


def _join_source_groups(quotations: DataFrame, source_groups: DataFrame) -> DataFrame:
    """Join each quoted sentence to the earlier source groups that contain it, unless both sides are short."""
    is_short = F.col("is_short")
    n_blocks = F.col("n_blocks")
    block_counts = aggregate_by_key(
        quotations, "hash", F.ceil(F.count("*") / _BLOCK_QUOTATIONS).alias("n_blocks")
    )
    quotations = quotations.join(block_counts, "hash").withColumn(
        "block", F.pmod(F.xxhash64("turn"), n_blocks)
    )
    source_groups = source_groups.join(block_counts, "hash").withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )

    def join_by_block(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(
            right.drop("is_short", "n_blocks"), ["conv_id", "hash", "block"]
        )

    pairs = join_by_block(quotations, source_groups.filter(~is_short)).union(
        join_by_block(quotations.filter(~is_short), source_groups.filter(is_short))
    )
    return pairs.filter(F.col("since") < F.col("turn"))


def _find_threads(replies: DataFrame) -> DataFrame:
    """Find each message's root and depth by pointer jumping. Each join doubles the distance covered."""
    is_reply = F.col("reply_to").isNotNull()
    initial_cols = {
        "thread": F.coalesce("reply_to", "turn"),
        "depth": is_reply.cast("long"),
        "is_open": is_reply,
    }
    threads = stage(replies.withColumns(initial_cols).drop("reply_to"), "threads")
    while not (unresolved := threads.filter("is_open")).isEmpty():
        ancestors = threads.toDF(
            "conv_id", "thread", "further", "distance", "is_still_open"
        )
        updated = unresolved.join(ancestors, ["conv_id", "thread"])
        updated = updated.select(
            *_MESSAGE_KEY,
            "further",
            F.col("depth") + F.col("distance"),
            "is_still_open",
        )
        threads = stage(
            threads.filter(~F.col("is_open")).union(updated).hint("rebalance"),
            "threads",
        )
    return threads.drop("is_open")
