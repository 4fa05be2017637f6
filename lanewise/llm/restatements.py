"""Determine from their matching windows whether a document restates a benchmark item.

Windows that match at the same offset form an *alignment*. Inserting or deleting a word starts a new alignment, so
nearby alignments that cover different parts of the item are merged into a *chain*. Placeholder slots must be
substituted consistently across a chain: an item that names one person twice is not restated by a text that names two
different people in those positions.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from lanewise.llm.templates import TokenKind


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for flagging a document as contaminated.

    A window has ``window`` tokens; a shorter item is a single window. A window found in more than ``shared_by`` items,
    such as a boilerplate instruction, does not identify any of them. Tokens outside such windows are *item-specific*.
    Matches must cover ``enough_tokens`` of those tokens or the fraction ``enough_share``, whichever is smaller.

    Matches with placeholders must also cover ``least_words`` non-placeholder words, and ``consistency`` is the minimum
    fraction of slots that must be substituted consistently. ``filter_bytes`` caps the size of the Bloom filter.
    """

    window: int = 8
    shared_by: int = 16
    enough_tokens: int = 13
    enough_share: float = 0.7
    least_words: int = 4
    consistency: float = 0.8
    filter_bytes: int = 2**25

    def suffices(self, n_matched: int, n_tokens: int) -> bool:
        return n_matched >= min(self.enough_tokens, self.enough_share * n_tokens)


class Item(NamedTuple):
    """One tokenization of an item: token ``kinds`` and ``values``, ``windows``, and start offsets of shared windows."""

    item_id: object
    content: int
    kinds: Sequence[int]
    values: Sequence[int]
    windows: Sequence[int]
    shared: Sequence[int]

    def tokens_under(self, starts: Sequence[int]) -> set[int]:
        width = len(self.values) - len(self.windows) + 1
        return {start + offset for start in starts for offset in range(width)}


class CandidatePassages(NamedTuple):
    """Candidate benchmark matches in one tokenization of a document: window start offsets and their token values."""

    starts: Mapping[int, Sequence[int]]
    values: Mapping[int, int]


def find_best_restatement(
    item: Item, passages: CandidatePassages, criteria: ContaminationCriteria
) -> tuple[int, int] | None:
    """Return the matched token and changed slot counts of the longest chain that meets ``criteria``, or ``None``.

    Ties go to the chain with the fewest changed slots.
    """
    specific_tokens = set(range(len(item.values))) - item.tokens_under(item.shared)
    scores = [
        _score_chain(item, specific_tokens, chain, passages, criteria)
        for chain in _build_chains(item, passages)
    ]
    return max(
        filter(None, scores), key=lambda score: (score[0], -score[1]), default=None
    )


def _build_chains(item: Item, passages: CandidatePassages) -> Iterator[dict[int, int]]:
    """Yield each chain as a map from item token index to document position, seeding from the longest alignments first."""
    alignments = defaultdict(set)
    for item_start, window in enumerate(item.windows):
        for doc_start in passages.starts.get(window, ()):
            alignments[doc_start - item_start].add(item_start)
    shifts = sorted(range(1 - len(item.values), len(item.values)), key=abs)
    for seed in sorted(
        alignments, key=lambda offset: (-len(alignments[offset]), offset)
    ):
        if seed in alignments:
            used_starts, chain = set(), {}
            for offset in (seed + shift for shift in shifts):
                if offset in alignments and used_starts.isdisjoint(alignments[offset]):
                    used_starts |= (starts := alignments.pop(offset))
                    chain = {
                        token: token + offset for token in item.tokens_under(starts)
                    } | chain
            yield chain


def _score_chain(
    item: Item,
    specific_tokens: set[int],
    chain: Mapping[int, int],
    passages: CandidatePassages,
    criteria: ContaminationCriteria,
) -> tuple[int, int] | None:
    # Count distinct document positions, since a few zeros in the document can align with a long run of them in the item.
    n_matched = len(set(chain.values()))
    n_specific = len({chain[token] for token in specific_tokens & chain.keys()})
    if specific_tokens:
        is_long_enough = n_specific >= criteria.window or criteria.suffices(
            n_matched, len(item.values)
        )
        is_specific = is_long_enough and criteria.suffices(
            n_specific, len(specific_tokens)
        )
    else:
        is_specific = n_matched == len(item.values)
    slots = [
        (item.kinds[token], item.values[token], passages.values[doc_position])
        for token, doc_position in chain.items()
        if item.kinds[token] != TokenKind.WORD
    ]
    has_min_words = not slots or len(chain) - len(slots) >= criteria.least_words
    if (
        is_specific
        and has_min_words
        and len(slots) - _count_conflicts(slots) >= criteria.consistency * len(slots)
    ):
        return n_matched, sum(
            original != replacement for _, original, replacement in slots
        )
    return None


def _count_conflicts(slots: Sequence[tuple[int, int, int]]) -> int:
    """Count violations of a one-to-one substitution.

    Each extra replacement for a value is a conflict, as is each extra name or unit mapped to the same replacement.
    Different numbers may share a replacement.
    """
    substitutions = {slot[1:] for slot in slots}
    non_numeric = {slot[1:] for slot in slots if slot[0] != TokenKind.NUMBER}
    return (
        len(substitutions)
        - len(dict(substitutions))
        + len(non_numeric)
        - len({replacement for _, replacement in non_numeric})
    )
