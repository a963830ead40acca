"""Greedy matching of ambiguous transfer legs within a task. `transfers` defines the blocks."""

import heapq
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_PAIR_SCHEMA = pa.schema(
    [
        ("out_entry_id", pa.int64()),
        ("in_entry_id", pa.int64()),
        ("days_apart", pa.int32()),
        ("gap_cents", pa.int64()),
    ]
)


class Tolerance(NamedTuple):
    """An inflow must arrive within `days` and differ by at most 1/`parts` of the outflow amount."""

    days: int = 3
    parts: int = 50


class _DuplicateLegs(NamedTuple):
    """Unmatched legs that are identical except for their ids, which are sorted ascending."""

    cents: int
    account: str
    day: int
    ids: deque[int]


def pair_blocks(
    batches: Iterator[pa.RecordBatch], block: Sequence[str], tolerance: Tolerance
) -> Iterator[pa.RecordBatch]:
    """Match legs sorted by the blocking key columns `block`. A block may span several batches."""
    buffer = None
    for batch in batches:
        legs = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        keys = np.column_stack([legs[name].to_numpy() for name in block])
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
        if pairs := [
            match_block(legs[start:stop], tolerance) for start, stop in pairwise(starts)
        ]:
            yield from pa.concat_tables(pairs).combine_chunks().to_batches()
        buffer = legs[starts[-1] :]
    if buffer is not None:
        yield from match_block(buffer, tolerance).to_batches()


def match_block(legs: pa.Table, tolerance: Tolerance) -> pa.Table:
    """Greedily match legs, closest pair first, without enumerating all candidate pairs.

    A heap holds one candidate per group of duplicate outflows: the closest inflow at the time of
    the last search. If that inflow is already matched when popped, the next closest is pushed.
    """
    outflows, inflows_by_day = _group_duplicate_legs(legs)
    heap = []

    def push_candidate(outflow: _DuplicateLegs) -> None:
        if outflow.ids and (
            candidate := _find_best_candidate(outflow, inflows_by_day, tolerance)
        ):
            heapq.heappush(heap, candidate)

    for outflow in outflows:
        push_candidate(outflow)
    pairs = []
    while heap:
        gap, days, out_id, in_id, outflow, inflow = heapq.heappop(heap)
        if inflow.ids and inflow.ids[0] == in_id:
            pairs.append(
                dict(zip(_PAIR_SCHEMA.names, (out_id, in_id, days, gap), strict=True))
            )
            outflow.ids.popleft()
            inflow.ids.popleft()
            if not inflow.ids:
                same_day_inflows = inflows_by_day[inflow.day]
                del same_day_inflows[bisect_left(same_day_inflows, inflow)]
        push_candidate(outflow)
    return pa.Table.from_pylist(pairs, _PAIR_SCHEMA)


def _group_duplicate_legs(
    legs: pa.Table,
) -> tuple[list[_DuplicateLegs], dict[int, list[_DuplicateLegs]]]:
    """Group duplicate legs and return the outflows and each day's inflows, sorted by amount."""
    ids_by_key = defaultdict(deque)
    columns = legs.sort_by("entry_id").select(
        ["entry_id", "is_outflow", "cents", "account", "day"]
    )
    for entry_id, *group_key in zip(*columns.to_pydict().values(), strict=True):
        ids_by_key[tuple(group_key)].append(entry_id)
    outflows, inflows_by_day = [], defaultdict(list)
    for (is_outflow, cents, account, day), entry_ids in sorted(ids_by_key.items()):
        groups = outflows if is_outflow else inflows_by_day[day]
        groups.append(_DuplicateLegs(cents, account, day, entry_ids))
    return outflows, inflows_by_day


def _find_best_candidate(
    outflow: _DuplicateLegs,
    inflows_by_day: dict[int, list[_DuplicateLegs]],
    tolerance: Tolerance,
) -> tuple | None:
    """Return the best candidate pair for the group's first outflow, prefixed with its sort key."""
    best = None
    max_gap = outflow.cents // tolerance.parts
    for days in range(tolerance.days + 1):
        inflows = inflows_by_day.get(outflow.day + days, [])
        pivot = bisect_left(inflows, (outflow.cents,))
        for scan_range in (range(pivot, len(inflows)), range(pivot - 1, -1, -1)):
            for index in scan_range:
                inflow = inflows[index]
                gap = abs(inflow.cents - outflow.cents)
                if gap > max_gap:
                    break
                candidate = (gap, days, outflow.ids[0], inflow.ids[0], outflow, inflow)
                if inflow.account != outflow.account and (
                    best is None or candidate < best
                ):
                    best, max_gap = candidate, gap
    return best
