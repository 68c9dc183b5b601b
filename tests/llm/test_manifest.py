from hashlib import sha256

import pytest

from newsloom.errors import InvalidInputError, MissingInputError
from newsloom.llm import manifest, queries
from newsloom.llm.manifest import (
    DOCUMENT_FIELDS,
    Manifest,
    ParentNode,
    compute_root_from_proof,
)
from tests.helpers import assert_same_rows, collect_records, table, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def hash_parts(parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    values = (row[name] for name in DOCUMENT_FIELDS)
    return hash_parts(
        "-" if value is None else f"{len(str(value).encode())}:{value}"
        for value in values
    )


def build_reference_merkle_tree(nodes, fan_out):
    """Return the Merkle root and each leaf's proof path (its left and right siblings at every level)."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, position in zip(paths, positions):
            start = position - position % fan_out
            path.append((nodes[start:position], nodes[position + 1 : start + fan_out]))
        nodes = [
            hash_parts(nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        positions = [position // fan_out for position in positions]
    return nodes[0], paths


def build_reference_manifest(rows, transform_row, fan_out=2):
    languages = sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row["doc_id"] is not None,
            row["doc_id"] or 0,
            compute_leaf_hash(row),
        ),
    )
    groups = [[row for row in sorted_rows if row["lang"] == lang] for lang in languages]
    subtrees = [
        build_reference_merkle_tree([compute_leaf_hash(row) for row in group], fan_out)
        for group in groups
    ]
    root, subroot_paths = build_reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    expected = []
    for group, (subroot, paths), subroot_path in zip(groups, subtrees, subroot_paths):
        for row, path in zip(group, paths):
            computed_hash = compute_leaf_hash(transform_row(row))
            for left, right in path + subroot_path:
                computed_hash = hash_parts([*left, computed_hash, *right])
            proof_hash = hash_parts(
                sibling
                for left, right in path + subroot_path
                for sibling in left + right
            )
            base_record = {
                "doc_id": row["doc_id"],
                "leaf": compute_leaf_hash(row),
                "subroot": subroot,
                "root": root,
            }
            expected.append(
                base_record
                | {
                    "proof_sha256": proof_hash,
                    "folded_root": computed_hash,
                    "verified": computed_hash == root,
                }
            )
    return expected


def make_document_rows(counts_by_lang):
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [
        (i * 37 % 1009 - 500, "web", lang, i, f"text {i} é")
        for i, lang in enumerate(langs)
    ]


def test_parent_node_reuses_hash_state_without_reading_left_siblings():
    parent = ParentNode([b"a", b"b", b"c", b"d"])
    parent.children = [None, None, None, b"d"]
    assert parent.digest.decode() == hash_parts("abcd")
    assert [
        parent.with_child(2, replacement).decode() for replacement in (b"x", b"y")
    ] == [hash_parts("abxd"), hash_parts("abyd")]


def test_multi_tier_trees_match_reference(spark, without_broadcasts, monkeypatch):
    monkeypatch.setattr(manifest, "_TILE_NODES", 4)
    counts_by_lang = {
        None: 3,
        "": 1,
        "en": 33,
        "é": 16,
        "z": 17,
        "Z": 4,
        "\uffff": 5,
        "🙂": 2,
        "enx": 1,
    }
    docs = table(spark, DOCUMENT_SCHEMA, *make_document_rows(counts_by_lang))

    def edit_row(row):
        return row | {"text": row["text"] + "!"} if row["doc_id"] % 5 == 0 else row

    copy_df = table(
        spark,
        DOCUMENT_SCHEMA,
        *(tuple(edit_row(row).values()) for row in collect_records(docs)),
    )
    expected = build_reference_manifest(collect_records(docs), edit_row)
    assert {row["verified"] for row in expected} == {True, False}
    assert_same_rows(collect_records(queries.verify_copy(docs, copy_df)), expected)


def test_proofs_with_higher_fan_out_verify_without_spark(spark, monkeypatch):
    monkeypatch.setattr(manifest, "_TILE_NODES", 9)
    docs = table(
        spark, DOCUMENT_SCHEMA, *make_document_rows({None: 1, "a": 28, "b": 9, "c": 2})
    )
    source_manifest = Manifest.of(docs, fan_out=3)
    expected = build_reference_manifest(collect_records(docs), dict, fan_out=3)
    proofs = collect_records(source_manifest.proofs())
    assert (
        {compute_root_from_proof(row["leaf"], row["proof"]) for row in proofs}
        == {source_manifest.root}
        == {expected[0]["root"]}
    )
    assert (
        compute_root_from_proof(proofs[0]["leaf"], proofs[1]["proof"])
        != source_manifest.root
    )
    assert collect_tuples(source_manifest.subroots()) == list(
        zip([None, *"abc"], dict.fromkeys(row["subroot"] for row in expected))
    )


def test_detects_missing_changed_and_added_rows(spark):
    unchanged, changed, missing, added = make_document_rows({"en": 4})
    source_manifest = Manifest.of(
        table(spark, DOCUMENT_SCHEMA, unchanged, changed, missing)
    )
    relabelled = (*changed[:2], "fr", *changed[3:])
    copy_df = table(spark, DOCUMENT_SCHEMA, unchanged, relabelled, added)
    actual = [
        (row["doc_id"], row["folded_root"] is None, row["verified"])
        for row in collect_records(source_manifest.verify(copy_df))
    ]
    assert sorted(actual) == [
        (unchanged[0], False, True),
        (changed[0], False, False),
        (missing[0], True, False),
    ]
    assert collect_tuples(source_manifest.unlisted(copy_df)) == [relabelled, added]


def test_every_edge_case_row_is_a_leaf(odd_docs):
    assert_same_rows(
        collect_records(queries.verify_copy(odd_docs, odd_docs)),
        build_reference_manifest(collect_records(odd_docs), dict),
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, no_docs):
    single_row_df = table(spark, DOCUMENT_SCHEMA, (1, None, "en", 1, "é"))
    leaf = hash_parts("1:1-2:en1:12:é")
    assert collect_tuples(queries.verify_copy(single_row_df, single_row_df)) == [
        (1, leaf, leaf, leaf, hash_parts(""), leaf, True)
    ]
    empty_manifest = Manifest.of(no_docs)
    assert (
        empty_manifest.root is None and empty_manifest.verify(single_row_df).isEmpty()
    )
    with pytest.raises(InvalidInputError):
        Manifest.of(single_row_df, fan_out=1)


def test_saved_manifest_verifies_copy_and_detects_corrupt_leaves(spark, tmp_path):
    rows = make_document_rows({None: 2, "en": 5})
    path = f"{tmp_path}/manifest"
    source_manifest = Manifest.of(
        table(spark, DOCUMENT_SCHEMA, *rows), fields=["doc_id", "text"], fan_out=3
    )
    source_manifest.save(path)
    loaded_manifest = Manifest.load(spark, path, trusted_root=source_manifest.root)
    copy_df = table(
        spark,
        DOCUMENT_SCHEMA,
        (*rows[0][:4], "rewritten"),
        (rows[1][0], "elsewhere", *rows[1][2:]),
        *rows[2:],
    )
    assert collect_tuples(loaded_manifest.verify(copy_df), "doc_id", "verified") == [
        (row[0], row is not rows[0]) for row in rows
    ]
    with pytest.raises(InvalidInputError, match="exists already"):
        source_manifest.save(path)
    with pytest.raises(InvalidInputError, match="lead to the root"):
        Manifest.load(spark, path, trusted_root=hash_parts("another"))

    # Simulate a corrupt manifest that is missing a leaf and, initially, its header file.
    spark.read.parquet(f"{path}/leaves").filter(
        f"doc_id != {rows[3][0]}"
    ).write.parquet(f"{tmp_path}/damaged/leaves")
    with pytest.raises(MissingInputError):
        Manifest.load(spark, f"{tmp_path}/damaged")
    (tmp_path / "damaged/manifest.json").write_text(
        (tmp_path / "manifest/manifest.json").read_text()
    )
    with pytest.raises(InvalidInputError, match="lead to the root"):
        Manifest.load(spark, f"{tmp_path}/damaged")


def test_manifest_diff_reports_changed_rows(spark, no_docs, tmp_path):
    *unchanged, edited, relabelled, duplicated, removed, added = make_document_rows(
        {"de": 3, None: 1, "en": 5}
    )
    old_manifest = Manifest.of(
        table(
            spark, DOCUMENT_SCHEMA, *unchanged, edited, relabelled, duplicated, removed
        )
    )
    changed_rows = [
        (*edited[:4], None),
        (*relabelled[:2], None, *relabelled[3:]),
        duplicated,
        duplicated,
        added,
        (None, *added[1:]),
    ]
    new_manifest = Manifest.of(table(spark, DOCUMENT_SCHEMA, *unchanged, *changed_rows))
    expected = [
        (edited[0], 1, 1),
        (relabelled[0], 1, 1),
        (duplicated[0], 0, 1),
        (removed[0], 1, 0),
        (added[0], 0, 1),
    ]
    assert collect_tuples(old_manifest.changes(new_manifest)) == [
        (None, 0, 1),
        *expected,
    ]
    assert (
        old_manifest._leaves_apart_from(new_manifest).count() == 5
        and old_manifest.changes(old_manifest).isEmpty()
    )

    Manifest.of(no_docs).save(f"{tmp_path}/empty")
    assert [
        row[1:]
        for row in collect_tuples(
            old_manifest.changes(Manifest.load(spark, f"{tmp_path}/empty"))
        )
    ] == [(1, 0)] * 8
