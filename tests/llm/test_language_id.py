import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import language_id, queries
from newsloom.llm.language_id import fit_languages, identify_languages, keep_identified
from newsloom.llm.ragged import Ragged
from tests.helpers import (
    get_physical_plan,
    collect_records,
    stored,
    table,
    collect_tuples,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose

# Two synthetic languages.
TRAINING_ROWS = [("xa", prose(seed, 80)) for seed in range(4)] + [
    ("xb", prose(9, 200, ("sch", "ung", "ä", "ta", "er")))
]


@pytest.fixture(scope="module")
def training(spark):
    return table(
        spark,
        "lang string, text string",
        *TRAINING_ROWS,
        (None, "qqq"),
        ("xc", None),
        ("xd", ""),
        ("und", "q"),
    )


@pytest.fixture(scope="module")
def models(training):
    return fit_languages(training)


def compute_reference_code_length(training_texts, text, order):
    def extract_contexts(data):
        padded = b"\xff" * order + data
        return [
            (byte, [padded[i + skip : i + order] for skip in range(order + 1)])
            for i, byte in enumerate(data)
        ]

    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        for byte, contexts in extract_contexts(training_text.encode()):
            for context in contexts:
                counts_by_context[context][byte] += 1
    bits = 0.0
    for byte, contexts in extract_contexts(text.encode()):
        excluded = set()
        for counts in (counts_by_context[context] for context in contexts):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if counts:
                bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(training, order, monkeypatch):
    texts = [prose(5, 30), "", "schung kalo 日本", "k", TRAINING_ROWS[0][1]]
    fitted = fit_languages(training, order)
    expected = [
        [
            compute_reference_code_length(
                [
                    training_text
                    for lang, training_text in TRAINING_ROWS
                    if lang == model_lang
                ],
                text,
                order,
            )
            for model_lang in ("xa", "xb")
        ]
        for text in texts
    ]
    assert list(fitted.trees) == ["xa", "xb"]
    assert np.allclose(
        fitted.code_lengths(Ragged.from_binary(pa.array(texts))), expected
    )
    monkeypatch.setattr(language_id, "_SPAN_BYTES", 16)
    assert np.allclose(
        fitted.code_lengths(Ragged.from_binary(pa.array(texts))), expected
    )


@pytest.mark.parametrize(
    "order, max_nodes", [(3, 1), (3, 60), (3, 10_000), (0, 8), (6, 60)]
)
def test_predictions_are_independent_of_memory_limit(spark, training, order, max_nodes):
    texts = [
        *(text for _, text in EDGE_CASE_ROWS),
        "schung täer",
        "Это совсем другой язык",
        prose(7, 20),
    ]
    docs = make_edge_case_documents(spark, list(enumerate(texts)))
    default_models = fit_languages(training, order)
    bounded_models = fit_languages(training, order, max_nodes)
    expected, actual = (
        collect_tuples(
            identify_languages(docs, fitted), "doc_id", "lang_pred", "score", "bits"
        )
        for fitted in (default_models, bounded_models)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        *(np.array([row[2:] for row in rows], float) for rows in (actual, expected)),
        rtol=1e-9,
    )


def test_filtering_is_independent_of_memory_limit(training, models, odd_docs):
    expected, actual = (
        Counter(keep_identified(odd_docs, fitted).collect())
        for fitted in (models, fit_languages(training, 3, 60))
    )
    assert actual == expected and 0 < expected.total() < len(EDGE_CASE_ROWS)


def test_probabilities_sum_to_one(models):
    for tree in models.trees.values():
        for context in (b"kal", b" ta", b"???", b"\xff\xff\xff"):
            assert np.exp2(
                -tree.bits((int.from_bytes(context) << 8) + np.arange(256), 3)
            ).sum() == pytest.approx(1)


def test_every_edge_case_row_gets_a_prediction(odd_docs, models):
    rows = collect_records(identify_languages(odd_docs, models))
    has_letter = [any(map(str.isalpha, text or "")) for _, text in EDGE_CASE_ROWS]
    assert [row["lang_pred"] != "und" for row in rows] == has_letter
    assert (
        [row["score"] >= 0.5 for row in rows]
        == [row["bits"] is not None for row in rows]
        == has_letter
    )
    assert rows[0]["lang_pred"] == "xa" and rows[0]["a.b"] == rows[0]["row"] == "x"
    identified_rows = collect_records(
        keep_identified(odd_docs, models, max_bits_per_byte=math.inf)
    )
    assert identified_rows == [
        row
        for row, is_identifiable in zip(collect_records(odd_docs), has_letter)
        if is_identifiable
    ]


def test_unknown_language_is_dropped_in_one_scoring_pass(spark, models):
    docs = documents(spark, {1: prose(7, 20), 2: "Это совсем другой язык", 3: None})
    identified_df = keep_identified(docs.repartition(1), models)
    assert (
        collect_tuples(identified_df, "doc_id") == [(1,)]
        and get_physical_plan(identified_df).count("best_language(") == 1
    )


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_df = table(spark, "lang string, text string", ("xb", "same"), ("xa", "same"))
    assert (
        collect_tuples(
            identify_languages(tied_df, fit_languages(tied_df)), "lang_pred", "score"
        )
        == [("xa", 0.5)] * 2
    )


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(
    no_docs, odd_docs, models
):
    empty_models = fit_languages(no_docs)
    assert set(
        collect_tuples(identify_languages(odd_docs, empty_models), "lang_pred", "score")
    ) == {("und", 0.0)}
    assert keep_identified(odd_docs, empty_models).count() == sum(
        any(map(str.isalpha, text or "")) for _, text in EDGE_CASE_ROWS
    )
    assert identify_languages(no_docs, models).isEmpty()


def test_held_out_documents_are_identified(spark, data_root):
    languages = {
        row["doc_id"]: row["lang"] for row in stored(data_root / "sf0.01", "documents")
    }
    rows = collect_records(queries.ppm_language_id(spark, str(data_root / "sf0.01")))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == languages[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.97
    )


def test_out_of_fold_code_lengths_match_reference_in_one_pass(spark):
    rows = [
        (doc_id, doc_id % 3, *row)
        for doc_id, row in enumerate(
            [*TRAINING_ROWS, ("xb", "schung täer"), ("xb", "qä")]
        )
    ]
    docs = table(
        spark, "doc_id long, fold long, lang string, text string", *rows
    ).coalesce(1)
    languages, counts = language_id._count_ngrams_by_language(docs, 3, docs["fold"])
    predictions_df = language_id._predict_out_of_fold(docs, languages, counts, 3, 10**6)
    expected = []
    for doc_id, fold, _, text in rows:
        training_sets = [
            [
                row_text
                for _, row_fold, row_lang, row_text in rows
                if row_fold != fold and row_lang == lang
            ]
            for lang in languages
        ]
        bits, best_lang = min(
            (compute_reference_code_length(training_texts, text, 3), lang)
            for training_texts, lang in zip(training_sets, languages)
        )
        expected.append((doc_id, best_lang, pytest.approx(bits)))
    assert get_physical_plan(predictions_df).count("ArrowEvalPython") == 1
    assert (
        collect_tuples(predictions_df, "row.doc_id", "best.lang_pred", "best.bits")
        == expected
    )


def test_query_matches_reference(spark, tmp_path):
    labelled_texts = [
        *TRAINING_ROWS,
        ("xa", "schung täer"),
        (None, "kalo"),
        *[("xb", "ungä")] * 3,
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(labelled_texts)]
    table(spark, "doc_id long, lang string, text string", *rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    training_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 3 != 1]
    expected = []
    texts_by_lang = {
        lang: [text for _, row_lang, text in training_rows if row_lang == lang]
        for _, lang, _ in training_rows
        if lang
    }
    for row in rows:
        code_lengths = {
            lang: compute_reference_code_length(texts, row[2], 3)
            for lang, texts in texts_by_lang.items()
        }
        best_lang = min(code_lengths, key=code_lengths.get)
        score = 1 / sum(
            2 ** (code_lengths[best_lang] - bits) for bits in code_lengths.values()
        )
        expected.append(
            (
                row[0],
                row not in training_rows,
                best_lang,
                pytest.approx(score),
                pytest.approx(code_lengths[best_lang]),
            )
        )
    assert collect_tuples(queries.ppm_language_id(spark, str(tmp_path))) == expected
