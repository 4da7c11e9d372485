"""Simple brute-force reference implementations of the corpus operators, for small inputs only."""

import base64
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import tiktoken
import xxhash

from barwright.llm.bpe import SPLIT_PATTERN


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text: str | None, size: int = 3) -> int:
    """Return the SimHash fingerprint as an unsigned 64-bit integer."""
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - size + 1, 1) if tokens else 0)
    shingles = [" ".join(tokens[start : start + size]).encode() for start in starts]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def components(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    """Map each ID to the lowest ID in its connected component."""
    component_ids: dict[int, int] = {}
    for root in sorted(fingerprints):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            for other, value in fingerprints.items():
                if (
                    other not in component_ids
                    and (value ^ fingerprints[node]).bit_count() <= max_distance
                ):
                    component_ids[other] = root
                    queue.append(other)
    return component_ids


def reference_dedup_lines(
    texts: list[str], min_lines: int, min_words: int
) -> list[str]:
    """Deduplicate lines by checking every sequence of consecutive non-blank lines."""
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        nonblank_line_nos = [
            line_no for line_no, line in enumerate(lines) if words(line)
        ]
        line_tokens = [tuple(words(lines[line_no])) for line_no in nonblank_line_nos]
        duplicate_positions = set()
        for start in range(len(nonblank_line_nos)):
            for end in range(start + 1, len(nonblank_line_nos) + 1):
                sequence = tuple(line_tokens[start:end])
                if sequence in seen and (
                    len(sequence) >= min_lines or sum(map(len, sequence)) >= min_words
                ):
                    duplicate_positions.update(range(start, end))
                seen.add(sequence)
        removed_line_nos = {nonblank_line_nos[pos] for pos in duplicate_positions}
        for pos in duplicate_positions & {pos - 1 for pos in duplicate_positions}:
            removed_line_nos.update(
                range(nonblank_line_nos[pos], nonblank_line_nos[pos + 1])
            )
        results.append(
            "\n".join(
                line
                for line_no, line in enumerate(lines)
                if line_no not in removed_line_nos
            )
        )
    return results


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def targets(sizes: dict, weights: dict, budget: float, max_epochs: float) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped_targets: dict = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped_targets.values())
        uncapped_weight = sum(
            weights[name] for name in sizes if name not in capped_targets
        )
        shares = {
            name: remaining_budget * weights[name] / uncapped_weight
            for name in sizes
            if name not in capped_targets
        }
        sources_over_cap = [
            name for name in shares if shares[name] > max_epochs * sizes[name]
        ]
        if not sources_over_cap:
            return capped_targets | shares
        capped_targets |= {name: max_epochs * sizes[name] for name in sources_over_cap}


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    rules.append(("hex", "[0-9a-f]+", 0, 24))
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def base_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(span: str) -> list[int]:
        return [int(char) for char in span if char.isdigit()]

    def is_card_number(span: str) -> bool:
        luhn_terms = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(span)))
        ]
        return (
            13 <= len(luhn_terms) <= 19
            and sum(v - 9 * (v > 9) for v in luhn_terms) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda span: max(map(int, span.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda span: 9 <= len(extract_digits(span)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def vocabulary_path(name: str = "byte_bpe_50k") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


def load_tiktoken_encoding(name: str = "byte_bpe_50k") -> tiktoken.Encoding:
    lines = map(bytes.split, vocabulary_path(name).read_bytes().splitlines())
    return build_encoding({base64.b64decode(token): int(rank) for token, rank in lines})


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def find_exact_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    query = np.array(vectors[query_id])
    similarities = {
        vec_id: float(
            np.dot(vector, query) / (np.linalg.norm(vector) * np.linalg.norm(query))
        )
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(similarities.items(), key=lambda item: (-item[1], item[0]))[:k]
