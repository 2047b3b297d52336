"""Brute-force reference implementations of the operators."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations
from operator import mul

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text, width):
    words = split_words((text or "").translate(_ASCII_LOWERCASE_MAP))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicate_groups(texts, width, threshold_pct):
    """Map each document ID to its shingle count and the smallest ID in its connected component."""
    sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in sets}
    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if groups[a] is not groups[b] and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: (len(sets[doc_id]), min(groups[doc_id])) for doc_id in sets}


def remove_repeated_windows(texts, window):
    """Map each document ID to the words that remain after removing previously seen windows."""
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_indices = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            passage = " ".join(words[start : start + window])
            if passage in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return remaining_words


def exact_top_k(queries, candidates, k):
    """Return each query's top ``k`` matches by dot product as ``(query_id, rank, vec_id, score)``.

    Both inputs are lists of ``(id, vector)`` pairs.
    """
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)
