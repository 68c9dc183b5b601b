import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from newsloom.errors import MissingInputError
from newsloom.llm import tokenizing
from newsloom.llm.tokenizing import DocumentTokenizer
from tests.llm.corpora import EDGE_CASE_ROWS

EDGE_CASE_CHARS = (
    "   \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000.,'stA1é\u0301Σ日🙂<|~"
)


def encode_texts(tokenizer, texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    return [row.tolist() for _, ids in tokenizer.encode([batch]) for row in ids]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(vocabularies, sample_texts, file):
    reference_encode = vocabularies(file)
    tokenizer = DocumentTokenizer.from_file(file, end_id=5)

    def assert_matches_reference(texts):
        assert encode_texts(tokenizer, texts) == [
            reference_encode(text) + [5] for text in texts
        ]

    @settings(max_examples=4, deadline=None, database=None)
    @given(st.randoms(use_true_random=True))
    def check_random_texts(rng):
        assert_matches_reference(
            [
                "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(0, 30)))
                for _ in range(2_000)
            ]
        )

    assert_matches_reference(
        [*sample_texts.values(), *(text for _, text in EDGE_CASE_ROWS)]
    )
    assert_matches_reference(["", None])
    check_random_texts()


def test_token_ids_remain_correct_when_word_cache_fills(
    vocabularies, sample_texts, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_SPAN_BYTES", 1)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    texts = [text for text in list(sample_texts.values())[:40] for _ in range(2)]
    batches = DocumentTokenizer.from_file("byte_bpe_50k.json", 5).encode(
        pa.record_batch({"text": [t]}) for t in texts
    )
    reference_encode = vocabularies("byte_bpe_50k.json")
    assert [ids.values.tolist() for _, ids in batches] == [
        reference_encode(text) + [5] for text in texts
    ]


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2, "n": 3}, [("e", " ")]))
    assert encode_texts(DocumentTokenizer(tokenizer.to_str(), end_id=9), ["ne n"]) == [
        [3, 2, 3, 9]
    ]


def test_missing_vocabulary_raises():
    with pytest.raises(MissingInputError):
        DocumentTokenizer.from_file("no-such-vocabulary.json", end_id=0)
