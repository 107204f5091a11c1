"""Secret detection using regex patterns and a characters-per-token heuristic.

A BPE vocabulary encodes natural language and code in multi-character tokens, but needs almost one
token per character for a random string. Digests and generated ids are equally random but not
secret, so their known formats are allowlisted first. The scan is map-only and needs no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import tiktoken
from pyspark.sql import DataFrame

from tarmac.llm.rows import column, map_texts
from tarmac.llm.vocabulary import Vocabulary

# Known secret formats: a value assigned to a credential keyword, a cloud access key id and a long
# hexadecimal string. Each pattern is paired with the minimum length of its `secret` group.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"(?P<secret>AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"(?P<secret>[0-9a-f]{24,})"), 24),
}
HIGH_ENTROPY_KIND = "random"

# Strings that may look high-entropy but are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (0x)?([0-9a-fA-F]{8}){4,16}                           # MD5 and SHA digests, commit ids
    | (md5|sha1|sha224|sha256|sha384|sha512)[-_].+          # digests that name their algorithm
    | [A-Z2-7]{32}                                          # SHA-1 in base 32
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                            # IPFS content ids
    | (.*[-_/])?[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}([-_/].*)?    # UUIDs
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                           # ULIDs
    | [-+/_0-9TZ]+                                          # numbers and timestamps
    | [-+/_]*+(                                             # names and paths made of short words
        (([A-Z]?[a-z]{1,19}+|[A-Z]{1,19}+)[0-9]{0,4}+|[0-9]++)([-+/_]++|$)
      )++
    """,
    re.VERBOSE,
)
# Prefixes that mark the string immediately after them as a digest or embedded data.
_ALLOWLIST_PREFIX_PATTERN = re.compile(
    r"""(md5|sha-?\d+|digest|checksum|etag|integrity|base64)["']?\x20?[:=,]\x20?["']?\Z""",
    re.IGNORECASE,
)


def scan_secrets(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    min_length: int = 16,
    max_chars_per_token: float = 1.9,
) -> DataFrame:
    """Add `secrets`, an array of `kind`, `start` and `end` spans in code points, end exclusive.

    The kinds are those in `SECRET_PATTERNS`, each matched leftmost and without overlap, plus
    `random`: a run of at least `min_length` key characters that is not allowlisted, is not inside
    another span, and averages at most `max_chars_per_token`. A span covers the full match, so an
    `assign` span runs from the name to the end of the value. Spans are sorted by start, then by
    kind in the order listed. Null and empty texts have no spans. Rows are scanned independently.
    """
    scanner = _SecretScanner(vocabulary, min_length, max_chars_per_token)
    secrets = map_texts(
        column(text),
        lambda texts: [scanner.spans(text) for text in texts],
        "array<struct<kind string, start long, end long>>",
    )
    return docs.withColumn("secrets", secrets)


@dataclass
class _SecretScanner:
    vocabulary: Vocabulary
    min_length: int
    max_chars_per_token: float

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match["secret"]) >= min_length
        ]
        spans += [(HIGH_ENTROPY_KIND, *span) for span in self._random_strings(text)]
        filtered_spans, max_end = [], 0
        for kind, start, end in sorted(spans, key=lambda span: span[1]):
            if kind != HIGH_ENTROPY_KIND or end > max_end:
                filtered_spans.append((kind, start, end))
            max_end = max(max_end, end)
        return filtered_spans

    def _random_strings(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self._candidate.finditer(text):
            start, candidate = match.start(), match[0]
            if _ALLOWLIST_PATTERN.fullmatch(
                candidate
            ) or _ALLOWLIST_PREFIX_PATTERN.search(text, max(0, start - 16), start):
                continue
            # Lowercase all-caps strings, since even real words take many tokens in uppercase.
            tokens = self._bpe.encode_ordinary(
                candidate.lower() if candidate.isupper() else candidate
            )
            if len(candidate) <= self.max_chars_per_token * len(tokens):
                yield match.span()

    @cached_property
    def _candidate(self) -> re.Pattern:
        return re.compile(
            rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"
        )

    @cached_property
    def _bpe(self) -> tiktoken.Encoding:
        ranks, pattern = self.vocabulary
        return tiktoken.Encoding(
            "scan", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
