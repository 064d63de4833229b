"""Pure-Python reference implementations of the operators, for lists of ``(doc_id, text)``."""

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations, groupby

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sliding_windows(sequence, size: int) -> list:
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def covered_positions(flags: list[bool], window_size: int) -> set[int]:
    """Return the positions covered by at least one flagged window."""
    positions, prev_end = set(), 0
    for start in (start for start, flag in enumerate(flags) if flag):
        positions.update(range(max(start, prev_end), start + window_size))
        prev_end = start + window_size
    return positions


def flag_duplicates(items: list, seen: set) -> list[bool]:
    return [item in seen or bool(seen.add(item)) for item in items]


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def dedup_substrings(docs, window_size: int) -> list[tuple]:
    """Return (doc ID, removed span count, kept bytes) for each document."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    window_hashes = [
        list(map(hash, sliding_windows(text, window_size))) for _, text in encoded_docs
    ]
    counts = Counter(value for hashes in window_hashes for value in hashes)
    rows = []
    for (doc_id, text), hashes in zip(encoded_docs, window_hashes):
        removed = covered_positions(
            [counts[value] > 1 for value in hashes], window_size
        )
        n_spans = sum(
            is_removed
            for is_removed, _ in groupby(range(len(text)), removed.__contains__)
        )
        rows.append(
            (doc_id, n_spans, bytes(b for i, b in enumerate(text) if i not in removed))
        )
    return sorted(rows)


def dedup_passages(docs, window_size: int) -> list[tuple]:
    """Return (doc ID, word count, kept words) for each document."""
    seen, rows = set(), []
    for doc_id, text in sorted(docs):
        words = tuple(WORD.findall(text or ""))
        removed = covered_positions(
            flag_duplicates(sliding_windows(words, window_size), seen), window_size
        )
        rows.append(
            (doc_id, len(words), [w for i, w in enumerate(words) if i not in removed])
        )
    return rows


def non_blank_lines(text: str | None) -> tuple[str, ...]:
    return tuple(
        filter(None, (line.strip(" \t\x0b\x0c\r") for line in (text or "").split("\n")))
    )


def dedup_lines(
    docs, window_size: int, min_chars: int = 100, copies: int = 5
) -> list[tuple]:
    """Return (doc ID, line count, removed line count, kept text) for each document."""
    counts = Counter((line,) for _, text in docs for line in non_blank_lines(text))
    seen_windows, seen_docs, rows = set(), set(), []
    for doc_id, text in sorted(docs):
        lines = text.split("\n") if text else []
        content_indices = [i for i, line in enumerate(lines) if WORD.search(line)]
        content = non_blank_lines(text)
        duplicate_runs = (
            [content_indices]
            if 0 < len(content) < window_size and content in seen_docs
            else []
        )
        seen_docs.add(content)
        for length in range(1, window_size + 1):
            windows = sliding_windows(content, length)
            for indices, window, is_duplicate in zip(
                sliding_windows(content_indices, length),
                windows,
                flag_duplicates(windows, seen_windows),
            ):
                if is_duplicate and (
                    length == window_size
                    or len("".join(window)) >= min_chars
                    or counts[window] >= copies
                ):
                    duplicate_runs.append(indices)
        removed = {i for run in duplicate_runs for i in range(run[0], run[-1] + 1)}
        kept_text = "\n".join(line for i, line in enumerate(lines) if i not in removed)
        rows.append((doc_id, len(lines), len(removed), text and kept_text))
    return rows


def simhash(text: str | None) -> int:
    words = WORD.findall(ascii_lower(text))
    shingles = sliding_windows(words, 3) or ([words] if words else [])
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = "".join(
        str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes)
    )
    return int(bits or "0", 2)


def hamming_components(fingerprints: dict, max_distance: int) -> dict:
    """Map each key to the smallest key in its component (edges: Hamming distance <= ``max_distance``)."""
    labels = {key: key for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance:
            min_label, max_label = sorted((labels[left], labels[right]))
            if min_label != max_label:
                labels = {
                    key: min_label if label == max_label else label
                    for key, label in labels.items()
                }
    return labels


def measure_contamination(docs, items, ngram_size: int = 13) -> list[tuple]:
    """Return (doc ID, word count, matched word count, item IDs, contaminated) for each document."""
    ngram_index = {}
    for item_id, text in items:
        words = tuple(BENCHMARK_WORD.findall(ascii_lower(text)))
        for ngram in sliding_windows(words, ngram_size) or ([words] if words else []):
            ngram_index.setdefault(ngram, set()).add(item_id)
    rows = []
    for doc_id, text in sorted(docs):
        words = tuple(BENCHMARK_WORD.findall(ascii_lower(text)))
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            matched_positions |= covered_positions(
                [ngram in ngram_index for ngram in sliding_windows(words, length)],
                length,
            )
            matched_ids = matched_ids.union(
                *(
                    ngram_index.get(ngram, ())
                    for ngram in sliding_windows(words, length)
                )
            )
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
                contaminated,
            )
        )
    return rows


def base_statistics(text: str | None) -> tuple:
    """Return the base quality statistics for a text.

    These are the counts of words, word characters, symbols, duplicate lines and words in
    repeated 8-grams, followed by whether the text fails the fixed-threshold rules.
    """
    words = tuple(WORD.findall(text or ""))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    counts = Counter(sliding_windows(words, 8))
    n_repeated_words = len(
        covered_positions([counts[ngram] > 1 for ngram in sliding_windows(words, 8)], 8)
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(flag_duplicates(lines, set())),
        n_repeated_words,
        len(words) < 20 or 100 * n_repeated_words > 30 * len(words),
    )
