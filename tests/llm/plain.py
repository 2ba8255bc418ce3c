"""Slow, simple reference implementations used to verify the corpus operators."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter, defaultdict

import tiktoken

from fleetledger.llm import vocabularies

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CERTAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def find_certain_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn_doubled_sum = sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return (
                16 <= len(digits) <= 19
                and (luhn_doubled_sum + sum(digits[::-2])) % 10 == 0
            )
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in CERTAIN_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def compute_quality_counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(b" ".join(words[start : start + width]) for start in starts)


def jaccard_components(
    rows: list[tuple], width: int = 5, min_percent: int = 80
) -> list[tuple]:
    """Return (ID, shingle count, minimum ID in its component, degree) for each (ID, text) row."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(index)
    neighbours = defaultdict(set)
    for left, shingle_set in enumerate(shingle_sets):
        overlaps = Counter(
            itertools.chain.from_iterable(
                inverted_index[shingle] for shingle in shingle_set
            )
        )
        for right, overlap in overlaps.items():
            if left != right and 100 * overlap >= min_percent * (
                len(shingle_set) + len(shingle_sets[right]) - overlap
            ):
                neighbours[left].add(right)

    component_ids = {}
    for index in range(len(rows)):
        if index not in component_ids:
            visited, frontier = {index}, {index}
            while (
                frontier := set().union(*(neighbours[node] for node in frontier))
                - visited
            ):
                visited |= frontier
            doc_ids = [rows[node][0] for node in visited if rows[node][0] is not None]
            component_ids |= dict.fromkeys(visited, min(doc_ids, default=None))
    return [
        (row[0], len(shingle_sets[i]), component_ids[i], len(neighbours[i]))
        for i, row in enumerate(rows)
    ]


def remove_duplicate_spans(
    rows: list[tuple], window_size: int = 100
) -> dict[int, tuple[list, bytes]]:
    """Map each document ID to its removed duplicate spans and its remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if (window := content[start : start + window_size]) in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], remaining_bytes
    return results


def build_tiktoken_encoder() -> tiktoken.Encoding:
    ranks = vocabularies.read_ranks(
        vocabularies.resolve_vocabulary_path("byte_bpe_50k.tiktoken")
    )
    pattern = vocabularies.SPLIT_PATTERN
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
