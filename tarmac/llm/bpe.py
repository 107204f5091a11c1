"""Byte-level BPE encoding and decoding of a column, with tiktoken-compatible token ids.

No shuffle is needed. Each task processes text in batches of a few megabytes, applies BPE merges
once per distinct pre-token in the batch, and assembles each text's token ids from the results.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tarmac.llm.rank_queue import BpeMerger
from tarmac.llm.rows import column, map_texts, expand_struct
from tarmac.llm.vocabulary import Vocabulary

BATCH_BYTES = 8 << 20


def encode(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """Add `token_ids`. Null or empty text yields no tokens; special tokens are read as plain text."""
    encoder = _Encoder(vocabulary)
    return docs.withColumn(
        "token_ids", map_texts(column(text), encoder, "array<int>", BATCH_BYTES)
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, *, ids: str = "token_ids"
) -> DataFrame:
    """Add the `decoded` bytes, or null if the id array is null or has a null or unknown id."""
    decoder = _Decoder(vocabulary)

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    return docs.withColumn("decoded", decode_batch(column(ids)))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Equivalent to `encode` followed by `decode`, with one transfer to Python instead of two."""
    encoder = _Encoder(vocabulary)
    decoder = _Decoder(vocabulary)

    def round_trip_batch(texts: list[str]) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["token_ids", "decoded"])

    schema = "token_ids array<int>, decoded binary"
    return expand_struct(
        docs, map_texts(column(text), round_trip_batch, schema, BATCH_BYTES)
    )


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self._pattern = regex.compile(vocabulary.pattern)
        self._merger = BpeMerger(vocabulary.ranks)
        self._masks = dict.fromkeys(
            map(ord, _find_chars_unknown_to_tiktoken()), "\N{REPLACEMENT CHARACTER}"
        )

    def __call__(self, texts: list[str]) -> pa.ListArray:
        unique_pretokens, codes = _factorize_pretokens(
            map(self._pattern.findall, texts)
        )
        if any(
            ord(character) in self._masks
            for character in set("".join(unique_pretokens))
        ):
            unique_pretokens, codes = _factorize_pretokens(
                map(self._split_masked, texts)
            )
        encoded_pretokens = self._merger.merge(
            [pretoken.encode() for pretoken in unique_pretokens]
        )
        ids = encoded_pretokens.take(np.concatenate(codes))
        pretoken_offsets = np.cumsum([0, *map(len, codes)])
        return pa.ListArray.from_arrays(ids.offsets.take(pretoken_offsets), ids.values)

    def _split_masked(self, text: str) -> list[str]:
        matches = self._pattern.finditer(text.translate(self._masks))
        return [text[match.start() : match.end()] for match in matches]


def _factorize_pretokens(
    pretokenized_texts: Iterable[list[str]],
) -> tuple[list[str], list[np.ndarray]]:
    """Return the distinct pre-tokens and, for each text, an array of indices into them."""
    code_by_pretoken: dict[str, int] = defaultdict(count().__next__)
    codes = [
        np.fromiter(map(code_by_pretoken.__getitem__, pretokens), np.int32)
        for pretokens in pretokenized_texts
    ]
    return list(code_by_pretoken), codes


def _find_chars_unknown_to_tiktoken() -> set[str]:
    """Find letters and digits that tiktoken treats as symbols due to its older Unicode tables."""
    pattern = r"[\p{L}\p{N}]{1,16}"
    code_points = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumerics = "".join(regex.findall(pattern, code_points))
    ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return set(alphanumerics).difference(
        bytes(probe.encode_ordinary(alphanumerics)).decode()
    )


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        token_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
        self._unknown = max(token_by_id) + 1
        self._tokens = pa.array(
            [token_by_id.get(rank) for rank in range(self._unknown + 1)], pa.binary()
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.values.fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        )
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, tokens), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)
