"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter


def jaccard(left: str | None, right: str | None) -> float:
    return _set_jaccard(_shingles(left), _shingles(right))


def _shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def _set_jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def find_similarity_clusters(rows: list[tuple]) -> Counter:
    """Cluster near-duplicates into connected components and return (doc_id, class_id, n_links) for each row."""
    shingles = [_shingles(text) for _, text in rows]
    neighbors = [
        {j for j in range(len(rows)) if _set_jaccard(left, shingles[j]) >= 0.8}
        for left in shingles
    ]
    result = Counter()
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        result[doc_id, min(ids, default=None), len(neighbors[i]) - 1] += 1
    return result


def find_benchmark_matches(
    text: str | None, items: list[tuple]
) -> tuple[int, set[int], list[str]]:
    """Return the text's word count, the matched word positions and the IDs of the matching benchmark items."""

    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), matched_positions, sorted(matched_ids)


def remove_repeated_windows(rows: list[tuple], size: int) -> Counter:
    """Return (doc_id, words not covered by any repeated n-gram) for each row."""
    tokenized = [(text or "").encode().split() for _, text in rows]
    ngrams = [
        [tuple(words[start : start + size]) for start in range(len(words) - size + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    result = Counter()
    for (doc_id, _), words, doc_ngrams in zip(rows, tokenized, ngrams, strict=True):
        removed = {
            start + i
            for start, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for i in range(size)
        }
        result[
            doc_id, tuple(word for pos, word in enumerate(words) if pos not in removed)
        ] += 1
    return result


def deduplicate_lines(
    rows: list[tuple], min_lines: int = 1, min_chars: int = 50
) -> Counter:
    """Return (doc_id, text) per row, keeping first occurrences. Only entirely blank texts may have blank lines."""
    seen, cleaned = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed = (text or "").split("\n"), set()
        for start, line in enumerate(lines):
            for size in {min_lines, 1 if len(line.strip()) >= min_chars else min_lines}:
                span = tuple(line.strip() for line in lines[start : start + size])
                if len(span) == size and all(span):
                    removed.update(range(start, start + size) if span in seen else ())
                    seen.add(span)
        cleaned[doc_id, text] = text and "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed
        )
    return Counter((doc_id, cleaned[doc_id, text]) for doc_id, text in rows)
