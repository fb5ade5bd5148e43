"""Test that chunked BPE encoding matches tiktoken and that decoding restores the original bytes."""

import hashlib
import struct
import unicodedata
from random import Random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hoplake.llm import bpe, queries
from hoplake.llm.merges import BpeMerger, merge_bytes
from tests.llm.corpora import create_documents_df, make_document, get_id_text_pairs


@pytest.fixture(scope="module")
def library(tokenizer) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def merge(tokenizer) -> BpeMerger:
    return BpeMerger(tokenizer.ranks)


def round_trip(docs, tokenizer, **chunk_options) -> list[tuple]:
    encoded = bpe.encode(docs, tokenizer, **chunk_options)
    return sorted(
        map(tuple, encoded.withColumn("bytes", bpe.decode("ids", tokenizer)).collect())
    )


def expected_round_trip(rows, encoding) -> list[tuple]:
    return sorted(
        (i, encoding.encode_ordinary(text), text.encode())
        for i, text in get_id_text_pairs(rows)
    )


def test_round_trip_matches_tiktoken(docs, rows, tokenizer, library):
    assert round_trip(docs, tokenizer) == expected_round_trip(rows, library)


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(5, 5), (24, 16)])
def test_encoding_is_independent_of_chunk_boundaries(
    spark, tokenizer, library, chunk_chars, overlap_chars
):
    rng = Random(1)
    fragments = [*"'l \na7é🙂\x85", "'s", "'ll", "  ", "\n\n", "the", "..."]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)]
    texts += [
        f"so it {fragment * 70} goes on and on <|endoftext|> " * 3
        for fragment in fragments
    ]
    rows = [make_document(n, text) for n, text in enumerate(texts)]
    chunk_options = {"chunk_chars": chunk_chars, "overlap_chars": overlap_chars}
    assert round_trip(
        create_documents_df(spark, rows), tokenizer, **chunk_options
    ) == expected_round_trip(rows, library)


def test_recent_unicode_letters_and_digits_match_tiktoken(spark, tokenizer, library):
    unassigned = (
        c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn"
    )
    recent_chars = regex.findall(r"[\p{L}\p{N}]", "".join(unassigned))
    texts = [
        "".join(f"a{c}'s 1{c}'ll " for c in recent_chars[n::40]) for n in range(40)
    ]
    rows = [
        make_document(n, text)
        for n, text in enumerate([*texts, *(text[:50] for text in texts)])
    ]
    chunk_options = {"chunk_chars": 500, "overlap_chars": 20}
    assert round_trip(
        create_documents_df(spark, rows), tokenizer, **chunk_options
    ) == expected_round_trip(rows, library)


@given(st.text("aeinrstéü漢", min_size=1, max_size=60))
@settings(deadline=None, database=None)
def test_merge_bytes_matches_tiktoken(tokenizer, library, word):
    assert merge_bytes(word.encode(), tokenizer.ranks) == library.encode_ordinary(word)


@given(
    st.lists(
        st.text("aeinrstéü漢", max_size=60) | st.text("a", min_size=60, max_size=70)
    )
)
@settings(deadline=None, database=None)
def test_batch_merge_matches_per_word_encoding(merge, library, words):
    merged = merge(pa.array(words, pa.string())).to_pylist()
    assert merged == list(map(library.encode_ordinary, words))


def test_finds_whole_word_token_unreachable_by_merges():
    merger = BpeMerger({bytes([value]): value for value in range(256)} | {b"abc": 256})
    assert merger(pa.array(["abc", "abcd"])).to_pylist() == [[256], [97, 98, 99, 100]]


def test_decode_preserves_partial_utf8_and_returns_null_for_invalid_ids(
    table, tokenizer
):
    id_lists = [[tokenizer.ranks[b"\xc3"]], [], None, [1, None], [-1], [10**6]]
    df = table("ids ARRAY<INT>", ({"ids": ids} for ids in id_lists)).coalesce(1)
    decoded = [value for (value,) in df.select(bpe.decode("ids", tokenizer)).collect()]
    assert decoded == [b"\xc3", b"", None, None, None, None]


def test_query_returns_digests_of_token_ids_and_bytes(spark, sample_dir, library):
    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(b).hexdigest() for b in (packed, text.encode())),
        )

    id_text_pairs = get_id_text_pairs(queries.read_corpus(spark, sample_dir).collect())
    result = queries.bpe_round_trip(spark, sample_dir).collect()
    assert sorted(map(tuple, result)) == sorted(
        compute_digests(*pair) for pair in id_text_pairs
    )
