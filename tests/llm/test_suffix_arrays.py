import os.path

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from newsloom.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from tests.llm.corpora import prose


def fibonacci_word(n):
    """Return the nth Fibonacci word, a worst case for recursion depth in suffix array construction."""
    return b"ab"[: n + 1] if n < 2 else fibonacci_word(n - 1) + fibonacci_word(n - 2)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"b", b"\xff", b"abab", b"aab"]), max_size=60
    ).map(b"".join)
)
@example(b"a" * 300)
@example(fibonacci_word(14))
@example((prose(1, 150) * 3).encode())
def test_suffix_and_lcp_arrays_match_brute_force(data):
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(expected, [len(data), *expected])
    ]
    assert (
        compute_permuted_lcp(text, suffix_array)[suffix_array].tolist() == expected_lcp
    )
