"""Sequential pure-Python conversation repair, used as a reference for the parallel implementation."""

import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

from lanewise.llm.turn_edits import EditCosts


def reference_repair_reports(
    messages: Iterable[tuple], costs: EditCosts = EditCosts()
) -> list[tuple]:
    """Return ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256`` per conversation."""
    conversations = defaultdict(list)
    for conv_id, *message in messages:
        conversations[conv_id].append(message)
    return [
        (conv_id, *_build_report(conv_messages, costs))
        for conv_id, conv_messages in conversations.items()
    ]


def _build_report(messages: list, costs: EditCosts) -> tuple:
    sorted_messages = sorted(
        messages, key=lambda message: [(value is not None, value) for value in message]
    )
    turns = {turn for turn, *_ in messages if turn is not None}
    seen = set()
    rows = []
    for _, role, text in sorted_messages:
        last_char = (text or "").rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        rows.append(
            (
                role or "",
                text,
                next((fault for fault, applies in checks.items() if applies), None),
            )
        )
        seen.add((role, text))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    fault_counts = [
        sum(fault == name for *_, fault in rows)
        for name in ("blank", "duplicate", "truncated")
    ]
    illegal_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(rows)
    )
    cost, audit, lines = _find_min_cost_repair(rows, costs)
    return (
        gaps,
        *fault_counts,
        illegal_transitions,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def _find_min_cost_repair(
    rows: list[tuple], costs: EditCosts
) -> tuple[int, str, tuple[str, ...]]:
    """Search edit scripts by increasing cost, breaking ties by audit string. A regex validates the role sequence."""
    heap, best_audits = [(0, "", 0, "", ())], {}
    while True:
        cost, audit, position, role_codes, lines = heapq.heappop(heap)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, lines
        if best_audits.setdefault((position, role_codes[-1:]), audit) != audit:
            continue
        edits = [("I", costs.insert, role, "") for role in ("user", "assistant")]
        for role, text, fault in rows[position : position + 1]:
            heapq.heappush(
                heap,
                (cost + costs.delete, audit + "D", position + 1, role_codes, lines),
            )
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                edits += [("K", costs.keep + penalty, role, text)] * bool(role)
                edits += [
                    ("R", costs.rerole + penalty, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for edit_code, edit_cost, role, text in edits:
            if re.fullmatch("s?(ua)*u?", role_codes + role[0]):
                next_state = (
                    position + (edit_code != "I"),
                    role_codes + role[0],
                    (*lines, f"{role}:{text}"),
                )
                heapq.heappush(heap, (cost + edit_cost, audit + edit_code, *next_state))
