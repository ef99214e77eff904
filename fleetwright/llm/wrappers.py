"""Wrapper induction: infer a union-free regular expression matching all pages of a template.

The wrapper is initialised from the first page. Each further page, or a wrapper built from other
pages, is aligned with it, and each mismatch generalises it (Crescenzi, Mecca and Merialdo, 2001):

- a text mismatch turns a literal into a text slot;
- an unmatched tag that occurred earlier in the sequence closes a repeat group;
- any other unmatched tag becomes optional.

Only new labels grow a wrapper, so its size depends on the template, not the number of pages.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from fleetwright.llm.markup import TEXT, PageNode

REPEAT = "#repeat"

# Number of distinct pages that must share a text for it to count as a template literal.
_MIN_SUPPORT = 3
# Longer sibling sequences are treated as lists, even before another page shows a different length.
_MAX_SEQUENCE_LENGTH = 32


@dataclass(eq=False)
class Term:
    """A wrapper node: an element or repeat group with child terms in ``body``, or a text.

    Attributes:
        count: Number of page nodes matched.
        chars: Total length of the matched text, of which ``link_chars`` were inside links.
        digest: Checksum of the text, or None once two matches have differed.
        witnesses: Checksums of up to ``_MIN_SUPPORT`` pages that contained this exact text.
    """

    label: str
    body: list[Term] = field(default_factory=list)
    optional: bool = False
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    digest: int | None = None
    witnesses: Sequence[int] = ()

    @property
    def members(self) -> list[Term]:
        """The child terms of a repeat group, otherwise a list containing only this term."""
        return self.body if self.label == REPEAT else [self]

    @property
    def is_literal(self) -> bool:
        """Whether this term is constant template text."""
        return self.digest is not None and len(self.witnesses) >= _MIN_SUPPORT

    def match(self, nodes: Sequence[PageNode]) -> Iterator[tuple[PageNode, Term]]:
        """Yield each child node of an element with its matching term in ``body``.

        A node with an unknown label is treated as optional and paired with a new term.
        """
        position = 0
        for node in nodes:
            if node.label not in self._places:
                yield node, build_page_wrapper(node)
                continue
            entries = self._places[node.label]
            index, term = entries[
                min(bisect_left(entries, (position,)), len(entries) - 1)
            ]
            position = index if self.body[index].label == REPEAT else index + 1
            yield node, term

    @cached_property
    def _places(self) -> dict[str, list[tuple[int, Term]]]:
        entries_by_label: dict[str, list[tuple[int, Term]]] = {}
        for index, term in enumerate(self.body):
            for member in term.members:
                entries_by_label.setdefault(member.label, []).append((index, member))
        return entries_by_label

    def __str__(self) -> str:
        inner = "".join(map(str, self.body))
        if self.label == REPEAT:
            return f"({inner}){'*' if self.optional else '+'}"
        text = "#literal" if self.is_literal else TEXT
        pattern = text if self.label == TEXT else f"<{self.label}>{inner}</>"
        return f"({pattern})?" if self.optional else pattern


def to_json(wrapper: Term) -> str:
    """Serialise a wrapper to JSON for shuffling or storage."""
    fields = list(Term.__dataclass_fields__)
    return json.dumps(
        wrapper,
        default=lambda term: [getattr(term, name) for name in fields],
        separators=(",", ":"),
    )


def from_json(text: str) -> Term:
    """Deserialise a wrapper written by :func:`to_json`."""

    def build_term(label: str, body: list, *field_values) -> Term:
        return Term(label, [build_term(*term) for term in body], *field_values)

    return build_term(*json.loads(text))


def build_page_wrapper(page: PageNode) -> Term:
    """Build a wrapper from a single page."""
    page_checksums = [_content_checksum(page, 0)]

    def to_term(node: PageNode) -> Term:
        if node.label != TEXT:
            return Term(
                node.label, _compact_terms([to_term(child) for child in node.children])
            )
        digest = zlib.crc32(node.text.encode())
        return Term(
            TEXT, [], False, 1, len(node.text), node.link_chars, digest, page_checksums
        )

    return to_term(page)


def generalise(wrapper: Term, other: Term) -> Term:
    """Merge two wrappers to match anything either does. Mutates both inputs; do not reuse them."""
    if REPEAT in (wrapper.label, other.label):
        return _build_repeat_group([wrapper], other, wrapper.optional or other.optional)
    wrapper.optional |= other.optional
    wrapper.count += other.count
    if wrapper.label != TEXT:
        wrapper.body = _align_terms(wrapper.body, other.body)
        return wrapper
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    if wrapper.digest == other.digest:
        wrapper.witnesses = sorted({*wrapper.witnesses, *other.witnesses})[
            :_MIN_SUPPORT
        ]
    else:
        wrapper.digest, wrapper.witnesses = None, ()
    return wrapper


def _content_checksum(node: PageNode, checksum: int) -> int:
    """Checksum the page text, ignoring adverts and menus so that duplicate pages hash the same."""
    for child in node.children:
        if not child.chrome:
            checksum = _content_checksum(child, checksum)
    return zlib.crc32(node.text.encode(), checksum)


def _shares_label(term: Term, other: Term) -> bool:
    return any(
        left.label == right.label for left in term.members for right in other.members
    )


def _align_terms(left_terms: list[Term], right_terms: list[Term]) -> list[Term]:
    if (
        len(left_terms) == len(right_terms) == 1
        and left_terms[0].label == right_terms[0].label != REPEAT
    ):
        return [generalise(left_terms[0], right_terms[0])]
    aligned: list[Term] = []
    left = _UnalignedTerms(left_terms)
    right = _UnalignedTerms(right_terms)
    while left.terms or right.terms:
        if (
            left.terms
            and right.terms
            and _shares_label(left.terms[-1], right.terms[-1])
        ):
            _append_term(aligned, generalise(left.terms.pop(), right.terms.pop()))
            continue
        unmatched = _find_side_with_extra_term(aligned, left, right).terms.pop()
        if not _try_fold_repeat(aligned, unmatched):
            unmatched.optional = True
            aligned.append(unmatched)
    return _compact_terms(aligned)


class _UnalignedTerms:
    """A stack of one side's unaligned terms, with the next term on top."""

    def __init__(self, terms: list[Term]):
        self.terms = terms[::-1]
        # Minimum stack size at which each label is still present.
        self._needs = {
            member.label: len(terms) - i
            for i, term in enumerate(terms)
            for member in term.members
        }

    def offers(self, term: Term) -> bool:
        """Return whether any remaining term shares a label with ``term``."""
        return any(
            0 < self._needs.get(m.label, 0) <= len(self.terms) for m in term.members
        )


def _find_side_with_extra_term(
    aligned: list[Term], left: _UnalignedTerms, right: _UnalignedTerms
) -> _UnalignedTerms:
    """Resolve a mismatch by returning the side whose next term is treated as unmatched."""
    for side, other in ((right, left), (left, right)):
        if (
            not other.terms
            or side.terms
            and aligned
            and _shares_label(aligned[-1], side.terms[-1])
        ):
            return side
    for side, other in ((left, right), (right, left)):
        if not other.offers(side.terms[-1]):
            return side
    return left if len(left.terms) >= len(right.terms) else right


def _append_term(aligned: list[Term], term: Term) -> None:
    """Append a term, merging a repeat group with any occurrences directly before it."""
    while term.label == REPEAT and aligned and _shares_label(aligned[-1], term):
        previous = aligned.pop()
        term = _build_repeat_group(
            [term], previous, term.optional and previous.optional
        )
    aligned.append(term)


def _try_fold_repeat(aligned: list[Term], unmatched: Term) -> bool:
    """Fold the terms from the last occurrence of ``unmatched``, if any, into a repeat group."""
    for start in reversed(range(len(aligned))):
        if _shares_label(aligned[start], unmatched):
            suffix = aligned[start:]
            del aligned[start:]
            _append_term(
                aligned,
                _build_repeat_group(
                    suffix, unmatched, all(term.optional for term in suffix)
                ),
            )
            return True
    return False


def _build_repeat_group(terms: list[Term], extra_term: Term, optional: bool) -> Term:
    """Build a repeat group with one member per label. If there are several, each is optional."""
    members: dict[str, Term] = {}
    for term in (*terms, extra_term):
        for member in term.members:
            existing = members.get(member.label)
            members[member.label] = generalise(existing, member) if existing else member
    for member in members.values():
        member.optional = len(members) > 1
    return Term(REPEAT, _prune_rarest_terms(list(members.values())), optional)


def _compact_terms(terms: list[Term]) -> list[Term]:
    if len(terms) <= _MAX_SEQUENCE_LENGTH:
        return terms
    compacted: list[Term] = []
    seen_labels: set[str] = set()
    for term in terms:
        labels = {member.label for member in term.members}
        if seen_labels.isdisjoint(labels) or not _try_fold_repeat(compacted, term):
            compacted = _prune_rarest_terms([*compacted, term])
        seen_labels |= labels
    return compacted


def _prune_rarest_terms(terms: list[Term]) -> list[Term]:
    """Drop rare terms to limit page-specific class names. :meth:`Term.match` rebuilds them."""
    if len(terms) <= 4 * _MAX_SEQUENCE_LENGTH:
        return terms
    by_frequency = sorted(
        terms, key=lambda term: -sum(member.count for member in term.members)
    )
    most_common = set(by_frequency[: 2 * _MAX_SEQUENCE_LENGTH])
    return [term for term in terms if term in most_common]
