import base64
import random
import string

import pytest

import corpus_pipeline
from newsloom.llm import language_id
from newsloom.llm.corpus import stage
from newsloom.llm.queries import table as read
from tests.helpers import stored, table, collect_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, prose
from tests.llm.test_jaccard_join import jaccard_join_brute_force
from tests.llm.test_repeats import find_spans_brute_force
from tests.llm.test_toxicity import insulting

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def foreign_texts():
    # Synthetic test data: a Russian paragraph and three kinds of gibberish.
    rng = random.Random(0)
    return [
        "Вчера в городе открылась новая библиотека, и у дверей с утра стояла очередь. "
        * 4,
        base64.b64encode(rng.randbytes(600)).decode(),
        "".join(rng.choices(string.ascii_lowercase + " ", k=800)),
        rng.randbytes(400).hex(),
    ]


def test_each_stage_transforms_previous_stage_output(spark, data_root, vocabularies):
    data_dir = str(data_root / "sf0.01")
    docs = read(spark, data_dir, "documents")
    snapshots = [dict(collect_tuples(docs, "doc_id", "text"))]
    for name, transform in corpus_pipeline.STAGES[:-1]:
        result_df = stage(transform(spark, docs, data_dir), name)
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        snapshots.append(dict(collect_tuples(docs, "doc_id", "text")))
    raw, non_toxic, identified, deduplicated, without_repeats = snapshots

    dropped_labels = [
        row["toxic"]
        for row in stored(data_dir, "labels")
        if row["doc_id"] not in non_toxic
    ]
    assert (
        non_toxic.items() < raw.items()
        and sum(dropped_labels) > 0.9 * len(dropped_labels) > 30
    )
    assert identified.items() <= non_toxic.items() and len(identified) > 0.99 * len(
        non_toxic
    )
    assert list(deduplicated) == [
        doc_id
        for doc_id, _, component_id in jaccard_join_brute_force(identified)[1]
        if doc_id == component_id
    ]
    changed_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if without_repeats.get(doc_id) != text
    }
    assert (
        changed_ids and changed_ids == find_spans_brute_force(deduplicated, 100).keys()
    )
    assert {
        doc_id
        for (doc_id,) in collect_tuples(
            corpus_pipeline.pack(spark, docs, data_dir), "doc_id"
        )
    } == without_repeats.keys()


def test_pipeline_handles_edge_case_and_empty_inputs(
    spark, odd_docs, no_docs, vocabularies, tmp_path
):
    for name, docs, expected in [
        ("odd", odd_docs, {-2, 3, 8, 2**62, 2**62 + 1}),
        ("empty", no_docs, set()),
    ]:
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        table(spark, "doc_id long, toxic int", (3, 0), (None, None)).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        assert {
            doc_id
            for (doc_id,) in collect_tuples(
                corpus_pipeline.run(spark, f"{tmp_path}/{name}"), "doc_id"
            )
        } == expected


def test_drops_foreign_texts_labelled_as_known_language(
    spark, data_root, foreign_texts
):
    data_dir = str(data_root / "sf0.1")
    source_df = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    foreign_df = table(
        spark,
        LABELLED_SCHEMA,
        *[(-1 - i, text, "en") for i, text in enumerate(foreign_texts * 3)],
    )
    retained_ids = collect_tuples(
        corpus_pipeline.drop_unidentified(spark, source_df.union(foreign_df), data_dir),
        "doc_id",
    )
    assert min(retained_ids) >= (0,) and len(retained_ids) > 0.995 * source_df.count()


@pytest.mark.parametrize("max_nodes", [200, 1_000_000])
def test_keeps_clean_texts_regardless_of_language_label(
    spark, foreign_texts, max_nodes
):
    # Synthetic languages: two common ones, and one with a single text.
    xb_syllables = ("sch", "ung", "ä", "ta", "er")
    clean_rows = [(prose(seed, 80), "xa") for seed in range(40)] + [
        (prose(seed, 80, xb_syllables), "xb") for seed in range(40)
    ]
    clean_rows += [
        (prose(40, 80), "xb"),
        (prose(41, 80), None),
        ("ka!", "xa"),
        (prose(0, 80, ("wy", "gj", "ø")), "xc"),
    ]
    invalid_rows = [
        (text, lang) for text in [*foreign_texts, None, "123"] for lang in ("xa", None)
    ] + [("456", "xc")]
    docs = table(
        spark,
        LABELLED_SCHEMA,
        *[(doc_id, *row) for doc_id, row in enumerate(clean_rows + invalid_rows)],
    )
    assert (
        collect_tuples(language_id.drop_unidentified(docs, max_nodes=max_nodes))
        == collect_tuples(docs)[: len(clean_rows)]
    )


@pytest.mark.parametrize("n_texts", [3, 5, 30])
def test_drops_gibberish_regardless_of_labelled_language_sample_size(
    spark, foreign_texts, n_texts
):
    # Two synthetic languages.
    clean_rows = [(prose(seed, 80), "xa") for seed in range(40)]
    clean_rows += [
        (prose(seed, 80, ("sch", "ung", "ä", "ta", "er")), "xb")
        for seed in range(n_texts)
    ]
    docs = table(
        spark,
        LABELLED_SCHEMA,
        *[
            (doc_id, *row)
            for doc_id, row in enumerate([*clean_rows, (foreign_texts[1], "xb")])
        ],
    )
    assert (
        collect_tuples(language_id.drop_unidentified(docs)) == collect_tuples(docs)[:-1]
    )


def test_pipeline_handles_edge_case_rows_with_trained_models(
    spark, vocabularies, tmp_path
):
    regular_rows = [
        (100 + i, (prose if i % 5 else insulting)(100 + i, 120)) for i in range(100)
    ]
    schema = f"{LABELLED_SCHEMA}, source string, n_chars long" + "".join(
        f", `{name}` string" for name in CONFLICTING_COLUMNS
    )
    docs = table(
        spark,
        schema,
        *[
            (*row, "xa", None, None, *["x"] * len(CONFLICTING_COLUMNS))
            for row in EDGE_CASE_ROWS + regular_rows
        ],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id, _ in regular_rows),
        (4, 0),
        (7, 0),
        (7, 0),
        (None, 1),
        (8, None),
    ]
    table(spark, "doc_id long, toxic int", *labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed_ids = {
        doc_id
        for (doc_id,) in collect_tuples(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
        )
    }
    assert packed_ids == {
        3,
        2**62 + 1,
        *(doc_id for doc_id, _ in regular_rows if doc_id % 5),
    }
