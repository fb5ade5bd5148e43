"""Tests for the array helpers and for message passing between blocks and partitions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hoplake.llm import messages
from hoplake.llm.arrays import distinct_rows
from hoplake.llm.words import Words, hash_words
from tests.llm.corpora import split_words

hypothesis_settings = settings(deadline=None, database=None)
COUNTS = st.one_of(st.integers(0, 300), st.integers(0, 2**63 - 1))


@given(st.lists(st.tuples(st.integers(0, 70_000), COUNTS, COUNTS)))
@hypothesis_settings
def test_replies_are_gathered_in_request_order(entries):
    entries = np.array(entries, np.int64).reshape(-1, 3)
    partition_ids = entries[:, 0]
    payloads = entries[:, 1:]
    requests = messages.scatter(7, partition_ids, pairs=payloads)
    replies = [messages.build_replies(0, requests.slice(0, 0), payloads[:0, :1])]
    for index, partition_id in reversed(list(enumerate(requests["part"].to_pylist()))):
        request = requests.slice(index, 1)
        left, right = messages.unpack(request["pairs"]).reshape(-1, 2).T
        replies.append(
            messages.build_replies(partition_id, request, (left ^ right)[:, None])
        )
    results = messages.gather_replies(partition_ids, pa.concat_tables(replies))
    assert results.tolist() == (payloads[:, 0] ^ payloads[:, 1]).tolist()


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**31 - 1, 2**62, -1])] * 4)))
@hypothesis_settings
def test_distinct_rows_preserves_first_occurrence_order(rows):
    distinct, codes = distinct_rows(np.array(rows, np.int64).reshape(-1, 4))
    assert list(map(tuple, distinct)) == list(dict.fromkeys(rows))
    assert list(map(tuple, distinct[codes])) == rows


@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x00\x85 aé🙂")))
@hypothesis_settings
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.values.to_pylist() == split_words(" ".join(texts))


@given(st.lists(st.text("ab\x00é", min_size=1, max_size=24)))
@hypothesis_settings
def test_word_hashes_are_batch_independent_and_distinct(words):
    hashes = hash_words(pa.array(words, pa.string())).tolist()
    assert hashes == [hash_words(pa.array([word]))[0] for word in words]
    assert len(set(hashes)) == len(set(words))
