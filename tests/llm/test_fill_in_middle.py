import re
from hashlib import sha256

import pytest

from newsloom.errors import InvalidInputError
from newsloom.llm import queries
from newsloom.llm.fill_in_middle import FillInMiddle, restore_documents
from tests.helpers import table, collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose


def compute_reference_fim(doc_id, text, seed=42, percent=50, spm_percent=80):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    *split_hashes, sample_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    form = "spm" if form_hash % 100 < spm_percent else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return doc_id, len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


def compute_reference_digests(texts, **fim_options):
    rows = (
        compute_reference_fim(doc_id, text, **fim_options)
        for doc_id, text in sorted(texts.items())
    )
    return [
        (
            *row[:-1],
            *(sha256(text.encode()).hexdigest() for text in (row[-1], texts[row[0]])),
        )
        for row in rows
    ]


@pytest.mark.parametrize("piece_units", [1, 3, 512])
def test_examples_match_reference_and_round_trip_for_any_chunk_size(spark, piece_units):
    edge_cases = [
        "one",
        " lead",
        "trail \n",
        "a <M> b",
        "<P>",
        "x <P y> <S <",
        "a\xa0b c\x1cd\x85e",
        "🙂 é 日本",
    ]
    texts = dict(enumerate(edge_cases * 6 + [prose(i, i) for i in range(40)], -20))
    fim = FillInMiddle(seed=7, percent=90, spm_percent=50, piece_units=piece_units)
    docs = documents(spark, texts)
    expected = [compute_reference_fim(*row, 7, 90, 50) for row in texts.items()]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert collect_tuples(fim.examples(docs)) == expected
    assert collect_tuples(restore_documents(fim.examples(docs))) == list(texts.items())
    assert collect_tuples(fim.digests(docs)) == compute_reference_digests(
        texts, seed=7, percent=90, spm_percent=50
    )


def test_restore_depends_only_on_output_and_form(spark):
    rows = [
        (1, "psm", "<P>a<S> c<M> b"),
        (2, "spm", "<S><P><M>all"),
        (3, "plain", "<S>x<P>y"),
        (4, None, None),
    ]
    examples_df = table(
        spark,
        "doc_id long, form string, output string",
        *rows,
        rows[0],
        (None, "plain", "no id"),
    )
    assert collect_tuples(restore_documents(examples_df)) == [
        (1, "a b c"),
        (2, "all"),
        (3, "<S>x<P>y"),
        (4, ""),
    ]


def test_handles_edge_cases_empty_input_and_invalid_percent(odd_docs, no_docs):
    assert collect_tuples(
        FillInMiddle(percent=100).digests(odd_docs)
    ) == compute_reference_digests(EDGE_CASE_TEXTS, percent=100)
    assert (
        FillInMiddle().digests(no_docs).isEmpty()
        and restore_documents(FillInMiddle().examples(no_docs)).isEmpty()
    )
    with pytest.raises(InvalidInputError):
        FillInMiddle(percent=101)


def test_both_sorts_share_one_shuffle(spark):
    lineage = (
        FillInMiddle()
        .digests(documents(spark, {1: "a b c"}))
        .rdd.toDebugString()
        .decode()
    )
    assert lineage.count("ShuffledRDD") == 1


def test_query_matches_reference(spark, sample_dir, sample_texts):
    assert collect_tuples(
        queries.fill_in_middle(spark, sample_dir)
    ) == compute_reference_digests(sample_texts)
