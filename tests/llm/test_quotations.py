import random
import re

import pytest

from newsloom.llm import queries, quotations
from newsloom.llm.quotations import (
    format_conversations,
    link_quotations,
    order_replies,
    quote_passages,
)
from tests.helpers import (
    apply_column_function,
    get_physical_plan,
    collect_records,
    table,
    collect_tuples,
)
from tests.llm.corpora import prose

SCHEMA = "conv_id long, turn long, role string, text string"
# A synthetic mailing list with two interleaved threads.
EMAIL_ROWS = [
    (1, 0, "user", "Which kiln is best? Mine cracks every pot."),
    (1, 1, "user", "Selling a wheel."),
    (
        1,
        2,
        "assistant",
        "On Monday, Kim wrote:\r\n> which KILN\r\n> is best?\r\n\r\nTry a gas kiln.",
    ),
    (
        1,
        3,
        "user",
        "Gas is dear.\n\n> Kim wrote:\n>> Which kiln is best? Mine cracks every pot.\n>\n> Try a gas kiln.",
    ),
    (1, 4, "assistant", "> Selling a wheel.\nHow much?"),
    (1, 5, "assistant", "First.\n\n > Mine cracks every pot.\n\nCool it slowly."),
    (1, 6, "user", "> > Gas is dear.\n> A mail that was lost.\nTrue."),
    (2, 7, "user", "> Try a gas kiln.\nQuoted from another list."),
]


def test_quote_levels_are_parsed(spark):
    actual = apply_column_function(
        spark, quote_passages, ["a\nb\n\nc\n> d\n>e\n> > 1>f\n>\n> g", "", None]
    )
    assert [(p["level"], p["passage"]) for p in actual[0]] == [
        (0, "a b"),
        (0, "c"),
        (1, "d e"),
        (2, "1>f"),
        (1, "g"),
    ]
    assert actual[1:] == [[], None]


def test_links_and_orders_replies_and_strips_quotes(spark):
    linked_df = link_quotations(table(spark, SCHEMA, *EMAIL_ROWS))
    ordered_df = order_replies(
        linked_df.selectExpr(
            "*", "'old' AS thread", "'old' AS depth", "'old' AS position"
        )
    )
    assert collect_tuples(
        ordered_df, "thread", "position", "turn", "reply_to", "depth", "text"
    ) == [
        (0, 0, 0, None, 0, "Which kiln is best? Mine cracks every pot."),
        (0, 1, 2, 0, 1, "Try a gas kiln."),
        (0, 2, 5, 0, 1, "First.\n\nCool it slowly."),
        (0, 3, 3, 2, 2, "Gas is dear."),
        (0, 4, 6, 3, 3, "True."),
        (1, 0, 1, None, 0, "Selling a wheel."),
        (1, 1, 4, 1, 1, "How much?"),
        (7, 0, 7, None, 0, "Quoted from another list."),
    ]
    chats_df = format_conversations(ordered_df)
    assert (
        dict(collect_tuples(chats_df, "thread", "chat"))[1]
        == "<|user|>\nSelling a wheel.\n<|assistant|>\nHow much?\n"
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(chats_df)
    )


def test_splits_deep_and_wide_threads_into_parts(spark, without_broadcasts):
    deep = [(1, i, "user", f"> Note {i - 1}.\nNote {i}. Regards.") for i in range(70)]
    wide = [(2, 0, "user", "Vote.")] + [
        (2, i, "user", "> Vote.\nYes.") for i in range(1, 70)
    ]
    parts = collect_records(
        format_conversations(
            order_replies(link_quotations(table(spark, SCHEMA, *deep, *wide))), 32
        )
    )
    parts.sort(key=lambda row: (row["conv_id"], row["part"]))
    assert [(row["thread"], len(row["turns"])) for row in parts] == [
        (0, 32),
        (0, 32),
        (0, 6),
    ] * 2
    actual = [(turn["turn"], turn["depth"]) for row in parts for turn in row["turns"]]
    assert actual == [(i, i) for i in range(70)] + [(i, min(i, 1)) for i in range(70)]


def test_handles_edge_case_messages(spark):
    long_text = prose(0, 40_000).replace("ka ", "ka.\n")
    rows = [
        (1, 0, None, "Tie one."),
        (1, 0, None, "Tie one."),
        (1, 1, "user", "Tie two."),
        (1, 1, "user", "Twice the same turn."),
        (1, 2, "user", "> Tie one. Tie two."),
        (1, 3, "user", None),
        (1, 4, "user", "> Said later. Said here.\nSaid here."),
        (1, 5, "user", f"Said later.\n{long_text}"),
        (1, 6, "user", ">" * 50_000 + long_text.replace("\n", "\n> ")),
        (None, 7, "user", "No list."),
        (1, None, "user", "No turn."),
    ]
    conflicting_schema = f"{SCHEMA}, level string, reply_to string, key string"
    linked_df = link_quotations(
        table(spark, conflicting_schema, *((*row, "x", "x", "x") for row in rows))
    )
    assert collect_tuples(linked_df, "turn", "reply_to", "text") == [
        (0, None, "Tie one."),
        (1, None, "Tie two."),
        (2, 1, ""),
        (3, None, ""),
        (4, None, "Said here."),
        (5, None, rows[7][3]),
        (6, 5, ""),
    ]
    assert collect_tuples(
        format_conversations(order_replies(linked_df)), "thread", "chat"
    )[0] == (0, "<|unknown|>\nTie one.\n")
    assert format_conversations(
        order_replies(link_quotations(table(spark, SCHEMA)))
    ).isEmpty()


@pytest.mark.parametrize("subset_sentences", [2, 6])
def test_any_earlier_message_containing_a_quoted_sentence_can_be_the_parent(
    spark, monkeypatch, subset_sentences
):
    monkeypatch.setattr(quotations, "_SUBSET_SENTENCES", subset_sentences)
    monkeypatch.setattr(quotations, "_BLOCK_QUOTATIONS", 3)
    # Synthetic emails as (quoted, body) sentences: one mailing list shares a signature, the rest use boilerplate.
    rng = random.Random(0)
    signature = "Sent from the pottery by the river."
    lines = [f"Line {'x' * i}." for i in range(8)]
    mailing_lists = [[([], ["Hello.", signature]), ([], ["Agreed.", signature])]]
    mailing_lists[0] += [(body, []) for _, body in mailing_lists[0]]
    mailing_lists += [
        [[rng.sample(lines, rng.randint(1, 4)) for _ in range(2)] for _ in range(30)]
        for _ in range(5)
    ]
    rows, expected = [], []
    for conv_id, emails in enumerate(mailing_lists):
        for turn, (quoted, body) in enumerate(emails):
            rows.append(
                (
                    conv_id,
                    turn,
                    "user",
                    "\n".join([*(f"> {line}" for line in quoted), *body]),
                )
            )
            overlaps = [
                sum(map(str.isalnum, "".join({*quoted} & {*earlier})))
                for _, earlier in emails[:turn]
            ]
            _, parent_turn = max(
                ((size, i) for i, size in enumerate(overlaps) if size),
                default=(0, None),
            )
            expected.append((conv_id, turn, parent_turn))
    assert expected[2:4] == [(0, 2, 0), (0, 3, 1)]
    assert (
        collect_tuples(
            link_quotations(table(spark, SCHEMA, *rows)), "conv_id", "turn", "reply_to"
        )
        == expected
    )


def test_matches_boilerplate_without_generating_candidate_pairs(spark, monkeypatch):
    # Synthetic emails containing only boilerplate lines.
    rng = random.Random(0)
    lines = [f"Line {'x' * i}." for i in range(20)]
    candidates = []
    find_pairs = quotations._long_rivals
    monkeypatch.setattr(
        quotations,
        "_long_rivals",
        lambda df: candidates.append(find_pairs(df)) or candidates[-1],
    )
    emails = [
        (set(rng.sample(lines, 3)), set(rng.sample(lines, 4))) for _ in range(600)
    ]
    texts = (
        "\n".join([*(f"> {line}" for line in quoted), *body]) for quoted, body in emails
    )
    parts_df = queries.rebuild_conversations(
        table(spark, SCHEMA, *[(1, i, "user", text) for i, text in enumerate(texts)])
    )
    actual = {
        turn["turn"]: turn["reply_to"]
        for part in collect_records(parts_df)
        for turn in part["turns"]
    }
    for turn, (quoted, _) in enumerate(emails):
        overlaps = [
            (sum(len(line) - 2 for line in quoted & body), i)
            for i, (_, body) in enumerate(emails[:turn])
        ]
        assert (
            actual[turn]
            == max((pair for pair in overlaps if pair[0]), default=(0, None))[1]
        )
    assert candidates[0].isEmpty()


def test_duplicate_long_templates_yield_at_most_one_candidate_per_quotation_and_template(
    spark, monkeypatch
):
    # Each synthetic email uses one of four templates as its body and quotes lines from several.
    rng = random.Random(0)
    lines = [f"Line {'x' * i}." for i in range(20)]
    candidates = []
    find_pairs = quotations._long_rivals
    monkeypatch.setattr(
        quotations,
        "_long_rivals",
        lambda df: candidates.append(find_pairs(df)) or candidates[-1],
    )
    templates = [set(rng.sample(lines, 12)) for _ in range(4)]
    emails = [(set(rng.sample(lines, 8)), rng.choice(templates)) for _ in range(600)]
    texts = (
        "\n".join([*(f"> {line}" for line in quoted), *body]) for quoted, body in emails
    )
    linked_df = link_quotations(
        table(spark, SCHEMA, *[(1, i, "user", text) for i, text in enumerate(texts)])
    )
    for (turn, reply_to), (quoted, _) in zip(
        collect_tuples(linked_df, "turn", "reply_to"), emails, strict=True
    ):
        overlaps = [
            (sum(len(line) - 2 for line in quoted & body), i)
            for i, (_, body) in enumerate(emails[:turn])
        ]
        assert (
            reply_to
            == max((pair for pair in overlaps if pair[0]), default=(0, None))[1]
        )
    assert len(emails) < candidates[0].count() <= len(templates) * len(emails)
