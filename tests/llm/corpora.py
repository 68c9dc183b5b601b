"""Small test corpora. All text is synthetic."""

import random

from tests.helpers import table

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "score",
    "ids",
    "row",
    "count",
    "start",
    "offset",
    "spans",
    "component_id",
    "id_range",
    "id",
    "a.b",
]


def prose(
    seed, n_words, syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "é", "zu")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (7, prose(1, 60)),
    (7, prose(1, 60)),
    (3, prose(1, 60)),
    (4, None),
    (5, ""),
    (6, " \t\n\x0b\x0c\r "),
    (None, "a row without an id"),
    (8, "the second text of this id"),
    (8, "one id, two texts"),
    (8, None),
    (
        -2,
        "It's 42°C… \xa0 \u2003naïve \n\n日本語のテキスト 🙂🙂 e\u0301 ΟΔΟΣ. <|endoftext|> \x00\x1c x\x85 y",
    ),
    (2**62 + 1, prose(2, 40_000)),
    (2**62, "a" * 30_000),
    (9, "1234 5678 !!!"),
]


def make_edge_case_documents(spark, rows):
    extra_fields = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    padded_rows = [
        (*row, None, None, None, *[None if i % 2 else "x"] * len(CONFLICTING_COLUMNS))
        for i, row in enumerate(rows)
    ]
    return table(
        spark,
        f"doc_id long, text string, lang string, source string, n_chars long{extra_fields}",
        *padded_rows,
    )


def documents(spark, texts):
    return table(spark, "doc_id long, text string", *texts.items())


def get_texts_by_id(rows):
    """Map each non-null ID to its first text in sort order (nulls last), replacing null with an empty string."""
    texts = {}
    for doc_id, text in sorted(
        rows, key=lambda row: (row[1] is None, (row[1] or "").encode())
    ):
        if doc_id is not None:
            texts.setdefault(doc_id, text or "")
    return dict(sorted(texts.items()))


EDGE_CASE_TEXTS = get_texts_by_id(EDGE_CASE_ROWS)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = {node: set() for node in nodes}
    component_ids = {}
    for src, dst, *_ in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
