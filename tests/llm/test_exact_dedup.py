"""Tests for exact deduplication against a reference that groups by the full normalised text."""

from collections import defaultdict

import duckdb

from changeloom.expected import load_expected_sql
from changeloom.llm import queries
from changeloom.llm.__main__ import main
from changeloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.samples import deduplicate_by_id, documents, prose, collect_sorted_tuples

LONG_TEXT = prose(1, 60_000)
ROWS = [
    *enumerate(
        [
            "Same Text",
            "same TEXT",
            "same texT",
            "same text ",
            "Él",
            "él",
            "ÉL",
            None,
            "",
        ]
    ),
    *enumerate(["K", "\u212a", "k"], 10),
    *enumerate([LONG_TEXT + " a", LONG_TEXT.upper() + " A", LONG_TEXT + " b"], 20),
    *((doc_id, "hot") for doc_id in range(100, 400)),
    *[(-5, "twice"), (-5, "twice"), (30, "one"), (30, "twice"), (None, "hot")],
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in deduplicate_by_id(rows).items():
        groups[text.encode().lower()].append(doc_id)
    return list(groups.values())


def test_groups_match_brute_force(spark):
    expected = [
        (n, max(ids), len(ids), n == max(ids))
        for ids in group_duplicates(ROWS)
        for n in ids
    ]
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, ROWS))
    ) == sorted(expected)


def test_keeps_max_id_per_group_and_preserves_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = sorted((max(ids), "extra") for ids in group_duplicates(ROWS))
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "kept")) == expected


def test_documents_with_distinct_prefixes_form_singleton_groups(spark):
    result_df = find_exact_duplicates(documents(spark, [(1, "a"), (2, "b"), (3, "cc")]))
    assert collect_sorted_tuples(result_df) == [(n, n, 1, True) for n in (1, 2, 3)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_cli_output_matches_reference_sql(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("changeloom.llm.__main__.build_session", lambda: spark)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_expected_sql(queries.exact_copies)).fetchall()
    main(["exact_copies", corpus_dir, f"{tmp_path}/out"])
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out")) == sorted(
        expected
    )
