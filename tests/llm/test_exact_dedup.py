"""Test exact deduplication against an in-memory reference, including under hash collisions."""

from collections import defaultdict

from pyspark.sql import functions as F

from hoplake.llm.exact_dedup import exact_duplicates
from hoplake.operators import skew
from tests.comparing import to_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    make_document,
    get_id_text_pairs,
    make_edge_case_documents,
    split_words,
)


def brute_force(rows: list[dict]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in get_id_text_pairs(rows):
        groups["".join(split_words(text))].append((-len(text), doc_id))
    return sorted(
        (i, min(group)[1], len(group)) for group in groups.values() for _, i in group
    )


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(docs, rows):
    assert to_sorted_rows(exact_duplicates(docs).drop("digest")) == brute_force(rows)


def test_handles_hash_collisions_and_skewed_groups(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rows = make_edge_case_documents() + [
        make_document(1_000 + n, "co py" + " " * (n % 3)) for n in range(300)
    ]
    docs = create_documents_df(spark, rows)
    groups = exact_duplicates(
        docs, digest=lambda content: F.length(content) % 3, salts=2
    )
    assert to_sorted_rows(groups.drop("digest")) == brute_force(rows)
