"""Brute-force reference implementations of the operators. Texts are passed as dicts keyed by document id."""

import re
from collections import Counter, defaultdict
from itertools import combinations


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def edit_distance(pattern, text, anywhere=False):
    """Return the Levenshtein distance from `pattern` to `text`, or to its closest substring if `anywhere` is set."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_char != text_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def remove_repeated_substrings(texts, min_bytes):
    """Yield (id, size in bytes, removed spans, remaining bytes) for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        text[i : i + min_bytes]
        for text in encoded.values()
        for i in range(len(text) - min_bytes + 1)
    )
    for doc_id, text in encoded.items():
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if counts[text[i : i + min_bytes]] > 1:
                removal_mask[i : i + min_bytes] = b"x" * min_bytes
        spans = [
            (match.start(), len(match[0])) for match in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def find_similar_groups(texts, width, min_percent):
    """Cluster documents by Jaccard similarity and return (id, shingle count, component id, link count) rows."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    links = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= min_percent * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    component_ids = components(shingles, links)
    n_links = Counter(doc_id for link in links for doc_id in link)
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], n_links[doc_id])
        for doc_id in shingles
    ]
