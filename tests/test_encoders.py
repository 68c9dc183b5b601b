import math

import numpy as np
import pytest
from tokenizers import Tokenizer

from newsloom.jobs import encoders as jobs
from newsloom.models.inference import score_texts
from newsloom.models.tokens import encode_tokens
from newsloom.queries import encoders as queries
from newsloom.queries.evaluation import embedding_map
from tests.helpers import collect_records, read_report, stored, table, collect_tuples


def load_valid_embeddings(data_dir):
    rows = [
        (row["row_id"], np.array(row["embedding"] or [], float))
        for row in stored(data_dir, "model_outputs")
    ]
    return {
        row_id: vector
        for row_id, vector in rows
        if len(vector) == 32 and np.isfinite(vector).all()
    }


def test_every_description_is_encoded(spark, data_dir, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for row in stored(data_dir, "world_articles"):
        token_ids = [
            49406,
            *tokenizer.encode(row["description"] or "").ids[:510],
            49407,
        ]
        padding = [0] * (512 - len(token_ids))
        expected.append(
            (
                row["row_id"],
                token_ids + padding,
                [1] * len(token_ids) + padding,
                len(token_ids),
            )
        )
    assert collect_tuples(queries.encode_tokens(spark, data_dir)) == sorted(expected)


def test_special_tokens_are_encoded_as_text_and_truncation_keeps_end_token(
    spark, tokenizer_file
):
    texts_df = table(spark, "text string", (None,), ("<|endoftext|>",))
    empty, special = collect_records(
        encode_tokens(
            texts_df,
            "text",
            tokenizer_file,
            start_id=-1,
            end_id=-2,
            pad_id=-3,
            max_length=4,
        )
    )
    assert (empty["input_ids"], empty["attention_mask"]) == (
        [-1, -2, -3, -3],
        [1, 1, 0, 0],
    )
    assert special["input_ids"][-1] == -2 and 49407 not in special["input_ids"]


def test_score_texts_accepts_custom_scorer(spark, taxonomy):
    def load_length_scorer():
        return lambda texts: [
            [1e6 + (len(text) == label) for label in range(6)] for text in texts
        ]

    scored_df = score_texts(
        table(spark, "text string", ("ab",), (None,)),
        "text",
        load_length_scorer,
        taxonomy,
    )
    confidence = pytest.approx(math.e / (math.e + 5))
    assert collect_tuples(scored_df) == [
        (None, 0, "Economy", confidence),
        ("ab", 2, "Conflict", confidence),
    ]


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message. Tags, integers and lengths must be below 128."""
    return b"".join(
        (
            bytes([number << 3, value])
            if isinstance(value, int)
            else bytes([number << 3 | 2, len(value)]) + value
        )
        for number, value in fields
    )


def make_identity_onnx_model():
    """Build a stub ONNX model that returns its input IDs as logits, with padding masked to zero."""

    def make_int64_value_info(name):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, 7)))))
        )

    node = encode_protobuf(
        (1, b"input_ids"), (1, b"attention_mask"), (2, b"logits"), (4, b"Mul")
    )
    inputs = [
        (11, make_int64_value_info(name)) for name in (b"input_ids", b"attention_mask")
    ]
    graph = encode_protobuf(
        (1, node), (2, b"ids"), *inputs, (12, make_int64_value_info(b"logits"))
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 14))))


def test_onnx_model_scores_truncated_and_padded_texts(
    spark, tiny, tokenizer_file, tmp_path
):
    pytest.importorskip("onnxruntime")
    (tmp_path / "ids.onnx").write_bytes(make_identity_onnx_model())
    articles_path = f"{tmp_path}/articles"
    table(spark, "title string", ("a z",), ("a a a a y a z",)).coalesce(
        1
    ).write.parquet(articles_path)
    inputs = articles_path, tiny.path("topics"), f"{tmp_path}/ids.onnx", tokenizer_file
    scored_df = jobs.score_articles(
        spark, *inputs, str(tmp_path), ["title"], max_length=6
    )
    assert collect_tuples(scored_df, "predicted_label_id", "truncated") == [
        (1, False),
        (4, True),
    ]


def test_encoder_head_accuracy_is_comparable_to_nearest_centroid_baseline(
    spark, small, tmp_path
):
    rows = collect_records(
        jobs.train_encoder_head(
            spark,
            small.path("world_articles"),
            small.path("model_outputs"),
            str(tmp_path),
        )
    )
    embeddings = load_valid_embeddings(small.folder)
    train, test = (
        [row for row in rows if row["split"] == name] for name in ("train", "test")
    )
    centroids = np.array(
        [
            np.mean(
                [embeddings[row["row_id"]] for row in train if row["label"] == label],
                axis=0,
            )
            for label in range(6)
        ]
    )
    baseline_accuracy = np.mean(
        [
            np.linalg.norm(centroids - embeddings[row["row_id"]], axis=1).argmin()
            == row["label"]
            for row in test
        ]
    )
    assert len(test) == -(-15 * len(rows) // 100)
    assert (
        np.mean([row["prediction"] == row["label"] for row in test])
        > baseline_accuracy - 0.03
    )
    assert len(read_report(spark, tmp_path, "confusion_matrix")) == 6
    assert len(read_report(spark, tmp_path, "prediction_analysis")) == len(test)


def test_embedding_map_projects_onto_top_two_principal_components(spark, small):
    embeddings = load_valid_embeddings(small.folder)
    points = np.array(collect_tuples(embedding_map(spark, small.folder), "x", "y"))
    variances = np.linalg.eigvalsh(np.cov(np.array(list(embeddings.values())).T))
    assert len(points) == len(embeddings)
    assert np.cov(points.T) == pytest.approx(np.diag(variances[:-3:-1]), abs=1e-6)


def test_held_out_accuracy_exceeds_majority_class_baseline(spark, small):
    test_rows = collect_records(
        queries.train_encoder_head(spark, small.folder).filter("split = 'test'")
    )
    baseline_accuracy = np.bincount([row["label"] for row in test_rows]).max() / len(
        test_rows
    )
    assert (
        np.mean([row["label"] == row["predicted_label"] for row in test_rows])
        > baseline_accuracy + 0.3
    )
    assert all(1 / 6 <= row["confidence"] <= 1 for row in test_rows)
