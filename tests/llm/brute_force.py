"""Brute-force reference implementations of the corpus operators. Texts must be in corpus order."""

import base64
import re
import string
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken

from moodlake.llm.tokens import SPLIT_PATTERN

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def remove_duplicate_substrings(texts, length):
    """Return the retained bytes and the removed (start, end) spans for each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        retained = bytes(
            byte for byte, removed in zip(data, mask, strict=True) if not removed
        )
        results.append(
            (retained, [match.span() for match in re.finditer(b"\1+", mask)])
        )
    return results


def get_shingles(text, width=5):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = WORD_PATTERN.findall(lowered)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def components(num_nodes, edges):
    """For each node 0, 1, ..., return the smallest node in its connected component."""
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def find_jaccard_components(texts, threshold_pct=75, width=5):
    shingle_sets = [get_shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)) > 0
        and 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    return components(len(texts), edges)


def compute_cosine_degrees_and_components(vectors, threshold=0.95):
    """Return each vector's degree and connected component in the cosine similarity graph."""
    normed = np.array(vectors, float)
    normed /= np.linalg.norm(normed, axis=1, keepdims=True)
    adjacency = (normed @ normed.T >= threshold) & ~np.eye(len(normed), dtype=bool)
    return adjacency.sum(axis=1).tolist(), components(
        len(normed), np.argwhere(adjacency).tolist()
    )


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def remove_duplicate_lines(texts, max_edits, min_chars):
    def is_near_duplicate(left, right):
        edit_limit = min(max_edits, min(len(left), len(right)) * max_edits // min_chars)
        return (
            abs(len(left) - len(right)) <= edit_limit
            and levenshtein(left, right) <= edit_limit
        )

    seen, results = set(), []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            is_short_blank = len(line) < min_chars and not WORD_PATTERN.search(line)
            if is_short_blank or not any(
                is_near_duplicate(line, seen_line) for seen_line in seen
            ):
                retained_lines.append(line)
            if not is_short_blank:
                seen.add(line)
        results.append(None if text is None else "\n".join(retained_lines))
    return results


def text_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + k for i, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def load_tiktoken_encoding(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
