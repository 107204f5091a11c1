import hashlib
import random

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.llm import bpe, queries
from tarmac.llm.rank_queue import BpeMerger, RankQueue
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string"


def test_rank_queue_pops_buckets_in_rank_order_across_levels():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 300_000, 4096, 64, 63]), np.arange(6))
    popped = [queue.pop()]
    queue.push(np.array([0, 4096]), np.array([6, 7]))
    while queue:
        popped.append(queue.pop())
    buckets = [(rank, sorted(positions)) for rank, positions in popped]
    assert buckets == [
        (63, [5]),
        (0, [6]),
        (64, [1, 4]),
        (4096, [3, 7]),
        (299_999, [0]),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab", min_size=1, max_size=40), max_size=6),
)
def test_merge_matches_tiktoken_even_when_long_tokens_outrank_subtokens(tokens, pieces):
    token_bytes = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(token_bytes)}
    encoding = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    merged = BpeMerger(ranks).merge([piece.encode() for piece in pieces])
    assert merged.to_pylist() == [encoding.encode_ordinary(piece) for piece in pieces]


def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, tiktoken_encoding
):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "repeated",
        "repeated",
        "It's   they'LL\n\n\tgo \x1c\x85\u00a0\u2028\ufeff  x \x00 <|endoftext|> ",
        "naïve 日本語 👩‍👩‍👧 ٣٤٥ ½ e\u0301",
        " ".join(
            f"a{chr(code_point)}{chr(code_point)} 1{chr(code_point)}"
            for code_point in range(0x800)
        ),
        "a" * 20_001,
        generate_text(rng, 4000).replace(" ", ""),
        generate_text(rng, 200_000, "bb"),
    ]
    docs = with_clashing_columns(
        table(spark, SCHEMA, enumerate(texts)), "token_ids decoded row"
    )
    expected = [
        (tiktoken_encoding.encode_ordinary(text or ""), (text or "").encode())
        for text in texts
    ]
    two_step_result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    for result in (bpe.encode_and_decode(docs, vocabulary), two_step_result):
        assert result.columns == docs.columns
        assert [
            (row.token_ids, row.decoded) for row in sorted(result.collect())
        ] == expected


def test_recent_unicode_letters_split_like_tiktoken(
    spark, vocabulary, tiktoken_encoding
):
    code_points = [
        *range(0x500, 0xD00),
        *range(0x10900, 0x10A00),
        *range(0x323A0, 0x32400),
    ]
    text = " ".join(f"{chr(code_point)}'s" for code_point in code_points)
    encoded = bpe.encode(table(spark, SCHEMA, [(1, text)]), vocabulary)
    assert encoded.first().token_ids == tiktoken_encoding.encode_ordinary(text)


def test_multi_megabyte_pre_token_is_fully_merged(vocabulary, tiktoken_encoding):
    piece = generate_text(random.Random(2), 400_000).replace(" ", "").encode()
    (ids,) = BpeMerger(vocabulary.ranks).merge([piece]).to_pylist()
    tokens = tiktoken_encoding.decode_tokens_bytes(ids)
    assert b"".join(tokens) == piece
    assert not any(
        left + right in vocabulary.ranks for left, right in zip(tokens, tokens[1:])
    )


def test_decode_returns_null_for_invalid_token_ids(spark, vocabulary):
    letter_id = vocabulary.ranks[b"a"]
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    id_lists = [
        None,
        [],
        [letter_id, None],
        [letter_id, 50_256],
        [-1],
        [10**9],
        [letter_id, lead_byte_id],
    ]
    docs = table(
        spark, "doc_id long, token_ids array<int>", enumerate(id_lists)
    ).coalesce(1)
    decoded = [row.decoded for row in sorted(bpe.decode(docs, vocabulary).collect())]
    assert decoded == [None, b"", None, None, None, None, b"a\xc3"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode_and_decode(table(spark, SCHEMA, []), vocabulary).collect() == []


def test_token_digests_query_matches_tiktoken(spark, sample_folder, tiktoken_encoding):
    def compute_digests(doc: dict) -> tuple:
        ids = tiktoken_encoding.encode_ordinary(doc["text"])
        texts = (" ".join(map(str, ids)), doc["text"])
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    expected = map(compute_digests, read_sample_rows(sample_folder, "documents"))
    assert_same_rows(queries.token_digests(spark, sample_folder), expected)
