"""Pure-Python reference implementations of the operators."""

import re
from itertools import combinations, groupby


def find_true_runs(mask):
    """Return the half-open ``(start, end)`` range of each run of true values."""
    groups = (
        list(group)
        for is_true, group in groupby(range(len(mask)), mask.__getitem__)
        if is_true
    )
    return [(group[0], group[-1] + 1) for group in groups]


def mark_repeated_bytes(texts, window=100):
    """Return a mask per document ID marking the bytes covered by a duplicate of an earlier window."""
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        masks[doc_id] = mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = [True] * window
            seen.add(data[start : start + window])
    return masks


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def find_similar_pairs(texts, width=5, percent=75):
    """Return the intersection and union sizes for each ID pair with Jaccard similarity of at least ``percent``%."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(sorted(shingle_sets), 2)
    }
    sizes = {
        (a, b): (n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
        if n
    }
    return {
        pair: (n, union)
        for pair, (n, union) in sizes.items()
        if 100 * n >= percent * union
    }


def components(texts, width=5, percent=75):
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in find_similar_pairs(texts, width, percent):
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


def split_benchmark_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_contamination(texts, items, window=13):
    """Return, per document ID, a mask of the words in benchmark n-grams and the sorted IDs of the matching items."""
    ngram_index = {}
    for item_id, item_text in items:
        words = split_benchmark_words(item_text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    results = {}
    for doc_id, text in texts.items():
        words, matched_ids = split_benchmark_words(text), set()
        hit_mask = [False] * len(words)
        for width in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_mask[start : start + width] = [True] * width
                    matched_ids |= item_ids
        results[doc_id] = hit_mask, sorted(
            str(item_id) for item_id in matched_ids - {None}
        )
    return results
