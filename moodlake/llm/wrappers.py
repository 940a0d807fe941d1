"""Union-free regular expressions over page markup, inferred by aligning pages.

A wrapper is a nested sequence of elements and text slots, in which any term can be optional and any
run of terms can repeat. A single page is a wrapper that matches only itself. Aligning two wrappers
produces one that matches the pages of both: a text mismatch makes the slot variable, and unmatched
markup becomes a repeated group if it matches adjacent terms, or optional otherwise. Based on
Crescenzi, Mecca and Merialdo, "RoadRunner", VLDB 2001.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

TEXT = "#text"

MAX_GROUP_LENGTH = 4

# Maximum number of terms to scan past a mismatch for a point where the sequences match again.
_LOOKAHEAD = 64


class Term(NamedTuple):
    """A wrapper tree node (an element or a text slot) with statistics from the aligned pages."""

    label: str
    # This term's label plus its first child's label. Only terms with equal shapes are aligned.
    shape: str
    children: tuple["Term", ...] = ()
    optional: bool = False
    # Length of the repeated group that starts at this term; 0 if no group starts here.
    cycle: int = 0
    seen: int = 1
    chars: int = 0
    link_chars: int = 0
    # Hash of the slot's text if it is identical in every occurrence; otherwise None.
    constant: int | None = None
    # The current page's (position, text) blocks that were aligned to this slot.
    blocks: tuple[tuple[int, str], ...] = ()


def align(one: Term, other: Term) -> Term:
    """Merge two terms of the same shape into a term that matches anything either one matches."""
    return Term(
        one.label,
        one.shape,
        (
            _align_sequences(one.children, other.children)
            if one.children or other.children
            else ()
        ),
        one.optional or other.optional,
        max(one.cycle, other.cycle),
        one.seen + other.seen,
        one.chars + other.chars,
        one.link_chars + other.link_chars,
        one.constant if one.constant == other.constant else None,
        one.blocks + other.blocks,
    )


def _align_sequences(left: Sequence[Term], right: Sequence[Term]) -> tuple[Term, ...]:
    terms, i, j, mismatched = [], 0, 0, False
    while i < len(left) or j < len(right):
        if i < len(left) and j < len(right) and left[i].shape == right[j].shape:
            terms.append(align(left[i], right[j]))
            i, j = i + 1, j + 1
            continue
        next_i, next_j = _find_resync_point(left, i, right, j)
        unmatched = (*left[i:next_i], *right[j:next_j])
        terms += [
            term if term.optional else term._replace(optional=True)
            for term in unmatched
        ]
        i, j, mismatched = next_i, next_j, True
    if mismatched:
        for length in range(1, min(MAX_GROUP_LENGTH, len(terms) // 2) + 1):
            terms = _collapse_tandem_repeats(terms, length)
    return tuple(terms)


def _find_resync_point(
    left: Sequence[Term], i: int, right: Sequence[Term], j: int
) -> tuple[int, int]:
    """Return the nearest pair of indices at which to resume alignment after a mismatch."""
    if i == len(left) or j == len(right):
        return len(left), len(right)
    # Treat a term with its predecessor's shape as a repeat, even if that shape also occurs later.
    if j and right[j].shape == right[j - 1].shape:
        return i, j + 1
    if i and left[i].shape == left[i - 1].shape:
        return i + 1, j
    index_by_shape = {}
    for index, term in enumerate(left[i : i + _LOOKAHEAD], i):
        index_by_shape.setdefault(term.shape, index)
    lookahead = enumerate(right[j : j + _LOOKAHEAD], j)
    matches = [
        (index_by_shape[term.shape], index)
        for index, term in lookahead
        if term.shape in index_by_shape
    ]
    left_is_longer = len(left) - i > len(right) - j
    fallback = (i + 1, j) if left_is_longer else (i, j + 1)
    return min(matches, key=sum, default=fallback)


def _collapse_tandem_repeats(terms: list[Term], length: int) -> list[Term]:
    """Collapse consecutive matching groups of `length` terms if their repeat count varies."""
    shapes = [term.shape for term in terms]
    collapsed = []
    start = 0
    while start < len(terms):
        stop = start + length
        while shapes[stop : stop + length] == shapes[start : start + length]:
            stop += length
        run = terms[start:stop]
        if len(run) <= length:
            run = run[:1]
            collapsed += run
        elif any(term.optional or term.cycle for term in run):
            group = [_align_all(run[offset::length]) for offset in range(length)]
            collapsed += [
                group[0]._replace(cycle=max(length, group[0].cycle)),
                *group[1:],
            ]
        else:
            collapsed += run
        start += len(run)
    return collapsed


def _align_all(terms: Sequence[Term]) -> Term:
    """Merge all repetitions into one term, which is optional only if all of them are."""
    optional = all(term.optional for term in terms)
    while len(terms) > 1:
        merged = [
            align(left, right)
            for left, right in zip(terms[::2], terms[1::2], strict=False)
        ]
        terms = [*merged, *terms[2 * len(merged) :]]
    return terms[0]._replace(optional=optional)


def walk(term: Term) -> Iterator[Term]:
    """Yield the term and all its descendants in breadth-first order."""
    queue = [term]
    for node in queue:
        queue += node.children
        yield node


def prune(
    wrapper: Term, limit: int, is_minor: Callable[[Term], bool] = lambda _: False
) -> Term:
    """Prune the wrapper to its full template plus at most `limit` rare terms.

    The template consists of the terms seen on at least half of the pages and their ancestors, so it
    scales with page size rather than page count. Among rare terms, minor subtrees are dropped
    first, then those with the least non-link text; a parent is never dropped before its children.
    Markup missing from the wrapper is realigned when a page is read, with only that page's counts.
    """
    terms = list(walk(wrapper))
    if len(terms) <= limit:
        return wrapper
    max_seen, non_link_chars = {}, {}
    for term in reversed(terms):
        child_ids = list(map(id, term.children))
        max_seen[id(term)] = max([term.seen, *map(max_seen.get, child_ids)])
        non_link_chars[id(term)] = (
            term.chars - term.link_chars + sum(map(non_link_chars.get, child_ids))
        )
    rare_ids = [id(term) for term in terms if 2 * max_seen[id(term)] < wrapper.seen]
    if len(rare_ids) <= limit:
        return wrapper
    minor_ids = set()
    for term in terms[1:]:
        if id(term) in minor_ids or is_minor(term):
            minor_ids.update(map(id, (term, *term.children)))
    pruned_ids = set(
        sorted(
            rare_ids,
            key=lambda id_: (id_ in minor_ids, -non_link_chars[id_], -max_seen[id_]),
        )[limit:]
    )

    def rebuild(term: Term) -> Term:
        return term._replace(
            children=tuple(rebuild(c) for c in term.children if id(c) not in pruned_ids)
        )

    return rebuild(wrapper)


def to_json(wrapper: Term) -> str:
    """Serialize the wrapper to JSON that `from_json` can read."""
    return json.dumps(wrapper, separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialize a wrapper written by `to_json`, discarding page-specific blocks."""

    def parse_term(fields: list) -> Term:
        return Term(*fields[:2], tuple(map(parse_term, fields[2])), *fields[3:-1])

    return parse_term(json.loads(text))


def to_pattern(term: Term) -> str:
    """The wrapper for reading, such as `<ul>(<li>#text</li>)+</ul>`; constant text is `#fixed`."""
    if term.label == TEXT:
        return TEXT if term.constant is None else "#fixed"
    parts, group_ends = [], []
    for i, child in enumerate(term.children):
        if child.cycle:
            group_ends.append(min(i + child.cycle, len(term.children)) - 1)
        child_pattern = (
            f"({to_pattern(child)})?" if child.optional else to_pattern(child)
        )
        parts.append(
            "(" * bool(child.cycle) + child_pattern + ")+" * group_ends.count(i)
        )
    body = "".join(parts)
    return f"<{term.label}>{body}</{term.label.split()[0]}>" if term.label else body
