import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import queries, toxicity
from newsloom.llm.toxicity import drop_toxic, fit_toxicity, score_documents
from tests.helpers import collect_records, stored, table, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose

# Made-up insults.
INSULTS = ["grobwart", "snivelfrump", "dunderquax"]
LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(2 + n_words // 50):
        words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, {i: (prose if i % 5 else insulting)(i, 10 + i) for i in range(200)}
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    edge_case_labels = [(0, 1), (5, 0), (1, None), (None, 1), (2, 7), (999, 1)]
    return fit_toxicity(
        corpus,
        table(
            spark,
            LABEL_SCHEMA,
            *((i, int(i % 5 == 0)) for i in range(200)),
            *edge_case_labels,
        ),
    )


def compute_reference_score(text, model):
    tokens = re.findall(
        rb"[a-z\x80-\xff]{1,24}", "".join(map(str.lower, text or "")).encode()
    )
    windows = [
        b" %b %b" % (b" ".join(tokens[i : i + 8]), toxicity.FILLER)
        for i in range(0, len(tokens), 8)
    ]
    toxic, non_toxic = model.dictionaries.compressors()
    savings = [
        len(non_toxic.compress(window)) - len(toxic.compress(window))
        for window in windows
    ]
    log_ratios = [
        math.log(
            (1 + sum(bytes_saved >= threshold for bytes_saved in savings))
            / (1 + rate * len(windows))
        )
        for rates in model.rates
        for threshold, rate in enumerate(rates, 1)
    ]
    return 1 / (1 + math.exp(-np.dot([1, *log_ratios], model.weights)))


def test_insults_compress_better_with_the_toxic_dictionary(model):
    hits, _ = model.dictionaries.hits(pa.array([*INSULTS, prose(900, 300)]))
    assert hits[:, toxicity.THRESHOLDS.index(6)].tolist() == [1, 1, 1, 0]


def test_scores_match_per_window_compression_reference(spark, model):
    texts = dict(
        enumerate(
            [
                *(text for _, text in EDGE_CASE_ROWS),
                *(insulting(900 + i, 7 * i) for i in range(20)),
            ]
        )
    )
    scores = dict(
        collect_tuples(
            score_documents(documents(spark, texts), model), "doc_id", "score"
        )
    )
    assert scores == pytest.approx(
        {i: compute_reference_score(text, model) for i, text in texts.items()}, rel=1e-9
    )


def test_flags_toxic_phrase_but_not_its_individual_words(spark):
    vocabulary = sorted(set(prose(0, 200).split()))
    phrase = [word for word in vocabulary if len(word) > 3][::30][:4]

    def make_text(seed):
        # The four words are equally frequent in both classes, but consecutive only in toxic texts.
        rng = random.Random(seed)
        words = rng.choices(vocabulary, k=80)
        for part in (phrase if seed % 5 else [" ".join(phrase)]) * 4:
            words.insert(rng.randint(0, len(words)), part)
        return " ".join(words)

    docs_df = documents(spark, {i: make_text(i) for i in range(1_200)})
    fitted_model = fit_toxicity(
        docs_df,
        table(spark, LABEL_SCHEMA, *((i, int(i % 5 == 0)) for i in range(1_000))),
    )
    is_clean = [
        i % 5 > 0
        for (i,) in collect_tuples(
            drop_toxic(docs_df.filter("doc_id >= 1000"), fitted_model), "doc_id"
        )
    ]
    assert is_clean.count(True) >= 0.98 * 160 and is_clean.count(False) <= 0.1 * 40


def test_classifies_unseen_texts_without_truncation(spark, model):
    texts = {
        1: insulting(901, 100),
        2: prose(902, 100),
        3: "You GROBWART! Snivelfrumps, all of you.",
        4: f"{prose(903, 20_000)} {insulting(904, 3_000)}",
        5: prose(905, 23_000),
    }
    assert collect_tuples(drop_toxic(documents(spark, texts), model), "doc_id") == [
        (2,),
        (5,),
    ]


def test_edge_case_rows_score_low_and_are_retained(odd_docs, no_docs, model):
    scores = [row["score"] for row in collect_records(score_documents(odd_docs, model))]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for score in scores
    )
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[4]
    assert collect_records(drop_toxic(odd_docs, model)) == collect_records(odd_docs)
    assert score_documents(no_docs, model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(3, 0)], [(3, 1)]])
def test_scores_are_zero_when_a_class_is_missing(spark, odd_docs, labels):
    untrained_model = fit_toxicity(odd_docs, table(spark, LABEL_SCHEMA, *labels))
    assert set(collect_tuples(score_documents(odd_docs, untrained_model), "score")) == {
        (0.0,)
    }


@pytest.mark.parametrize("labels", [[(4, 1), (7, 0), (8, 1)], [(4, 1), (9, 0)]])
def test_model_is_calibrated_when_both_classes_are_present(spark, odd_docs, labels):
    fitted_model = fit_toxicity(odd_docs, table(spark, LABEL_SCHEMA, *labels))
    assert all(
        0 < score < 1
        for (score,) in collect_tuples(score_documents(odd_docs, fitted_model), "score")
    )


def test_sample_respects_text_and_byte_limits(spark, corpus, no_docs):
    labels_df = table(spark, LABEL_SCHEMA, *((i, int(i % 5 == 0)) for i in range(200)))
    sample_df, weights = toxicity._sample_labelled_texts(
        corpus, labels_df, max_texts=30, max_bytes=10**6
    )
    assert collect_tuples(sample_df.groupBy("is_toxic").count()) == [
        (False, 30),
        (True, 30),
    ]
    assert weights == pytest.approx({False: 1.6, True: 0.4})
    sample_df, _ = toxicity._sample_labelled_texts(
        corpus, labels_df, max_texts=999, max_bytes=2_000
    )
    sizes_df = (
        sample_df.selectExpr("is_toxic", "octet_length(text)").groupBy("is_toxic").sum()
    )
    assert [1_000 < size <= 2_000 for _, size in collect_tuples(sizes_df)] == [
        True,
        True,
    ]
    assert fit_toxicity(no_docs, labels_df).dictionaries is None


def test_held_out_precision_and_recall_exceed_thresholds(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"] for row in stored(data_root / "sf0.1", "labels")
    }
    rows = collect_records(
        queries.compression_toxicity(spark, str(data_root / "sf0.1"))
    )
    holdout = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    predicted, actual = np.array(holdout, bool).T
    assert actual[predicted].mean() > 0.95 and predicted[actual].mean() > 0.85
