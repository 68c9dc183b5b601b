import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from newsloom.errors import InvalidInputError
from newsloom.jobs import encoders as jobs
from newsloom.models.windows import WindowConfig, score_windows
from newsloom.queries import encoders as queries
from newsloom.sources.schemas import SCHEMAS
from newsloom.sources.tables import write_table
from tests.helpers import (
    assert_same_rows,
    collect_records,
    read_report,
    stored,
    table,
    collect_tuples,
)
from tests.test_encoders import make_identity_onnx_model


@pytest.fixture
def score(spark, tokenizer_file, tmp_path):
    keywords_by_label = {1: ["oil", "", " "], 2: ["Army camp", "army camp", None]}
    topics = [
        (label, str(label), [("fr", "oil"), *(("en", keyword) for keyword in keywords)])
        for label, keywords in keywords_by_label.items()
    ]
    write_table(table(spark, SCHEMAS["topics"], *topics), f"{tmp_path}/topics")

    def score_titles(*titles, tokenizer=tokenizer_file, **options):
        write_table(
            table(spark, "row_id bigint, title string", *enumerate(titles)),
            f"{tmp_path}/articles",
        )
        inputs = f"{tmp_path}/articles", f"{tmp_path}/topics", tokenizer, str(tmp_path)
        return jobs.score_long_articles(spark, *inputs, text_cols=["title"], **options)

    return score_titles


def test_windows_overlap_and_stop_once_last_token_is_covered(spark):
    tokens_df = table(
        spark,
        "row_id int, ids array<int>",
        *[(n, list(range(n))) for n in (0, 4, 5, 7, 8)],
    )
    assert collect_tuples(
        WindowConfig(window_length=4, overlap=1).cut(tokens_df, F.col("ids")),
        "n_tokens",
        "window_ids",
    ) == [
        (0, []),
        (4, [0, 1, 2, 3]),
        *[(5, [0, 1, 2, 3]), (5, [3, 4])],
        *[(7, [0, 1, 2, 3]), (7, [3, 4, 5, 6])],
        *[(8, [0, 1, 2, 3]), (8, [3, 4, 5, 6]), (8, [6, 7])],
    ]
    with pytest.raises(InvalidInputError):
        WindowConfig(window_length=4, overlap=4)


def test_keywords_beyond_or_spanning_window_boundary_change_label(
    spark, score, tmp_path
):
    scored_df = score(
        "oil " + "so " * 600 + "army camp",
        "oil " + "so " * 508 + "army camp",
        "oil oil",
        None,
    )
    columns = (
        "row_id",
        "n_tokens",
        "n_windows",
        "first_window_label_id",
        "predicted_label_id",
    )
    assert collect_tuples(scored_df, *columns) == [
        (0, 603, 2, 1, 2),
        (1, 511, 2, 1, 2),
        (2, 2, 1, 1, 1),
        (3, 0, 1, 0, 0),
    ]
    assert dict(collect_tuples(scored_df, "row_id", "confidence"))[2] == pytest.approx(
        math.e / (math.e + 5)
    )
    assert read_report(spark, tmp_path, "long_articles") == [
        {"n_articles": "4", "n_long": "2", "n_decided_later": "2"}
    ]


def test_supports_custom_window_scorer(spark, score):
    def load_length_scorer():
        return lambda windows: [
            [len(ids) == label for label in range(6)] for ids in windows
        ]

    scored_df = score(
        "a b c d e f g h",
        model=load_length_scorer,
        windowing=WindowConfig(4, 1),
        batch_size=2,
    )
    assert collect_tuples(scored_df, "logits") == [([0, 0, 1 / 3, 0, 2 / 3, 0],)]
    with pytest.raises(PythonException, match="3 logits"):
        score_windows(
            table(spark, "window_ids array<int>", ([1],)),
            load_length_scorer,
            n_classes=3,
        ).collect()


def test_onnx_model_receives_windows_wrapped_in_special_tokens(
    score, tokenizer_file, tmp_path
):
    pytest.importorskip("onnxruntime")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    ids = tokenizer.encode("a b c d e f").ids
    tokenizer.post_processor = processors.TemplateProcessing(
        "<s> $A </s>", special_tokens=[("<s>", 2), ("</s>", 4)]
    )
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    (tmp_path / "window-ids.onnx").write_bytes(make_identity_onnx_model())
    options = {
        "tokenizer": f"{tmp_path}/tokenizer.json",
        "model": f"{tmp_path}/window-ids.onnx",
    }
    scored_df = score("a b c d e f", windowing=WindowConfig(4, 1), **options)
    assert collect_tuples(scored_df, "logits") == [
        (np.mean([[2, *ids[:4], 4], [2, *ids[3:], 4, 0]], axis=0).tolist(),)
    ]


def test_score_long_texts_matches_reference_implementation(
    spark, data_dir, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    keywords_by_label = [[] for _ in range(6)]
    expected = []

    def serialize_ids(ids):
        return "".join(f"<{token_id}>" for token_id in ids)

    for topic in stored(data_dir, "topics"):
        english_keywords = [
            entry["keyword"] or ""
            for entry in topic["keywords"]
            if entry and entry["lang"] == "en"
        ]
        keywords_by_label[topic["label"]] = list(
            filter(
                None,
                (
                    serialize_ids(tokenizer.encode(keyword).ids)
                    for keyword in english_keywords
                ),
            )
        )
    for row in stored(data_dir, "world_articles"):
        ids = tokenizer.encode(row["description"] or "").ids
        windows = [
            serialize_ids(ids[start : start + 510])
            for start in range(0, max(len(ids) - 128, 1), 382)
        ]
        logits = np.array(
            [
                [
                    sum(keyword in window for keyword in keywords)
                    for keywords in keywords_by_label
                ]
                for window in windows
            ]
        )
        exp_logits = np.exp(logits.mean(axis=0))
        metadata = {
            "row_id": row["row_id"],
            "n_tokens": len(ids),
            "n_windows": len(windows),
        }
        labels = {
            "predicted_label_id": int(exp_logits.argmax()),
            "first_window_label_id": int(logits[0].argmax()),
        }
        expected.append(
            metadata
            | labels
            | {"confidence": float(exp_logits.max() / exp_logits.sum())}
        )
    assert max(row["n_windows"] for row in expected) > 2
    assert_same_rows(
        collect_records(queries.score_long_texts(spark, data_dir)), expected
    )
