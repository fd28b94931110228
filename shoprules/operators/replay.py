"""Order change replay split into pieces, for orders with very many changes.

An update's outcome depends on the order as earlier updates left it: its
owner, its quantity and its status.  Replaying one order's updates in a
single pass keeps memory constant but puts all of that order's updates in
one task.  Here each order's updates are cut into pieces by arrival and
each piece is summarised in parallel as a function from the piece's
starting row to its ending row:

* The starting row is unknown while summarising, so it is carried
  symbolically.  Each component is either the start value or a concrete
  value.
* A decision that depends on the start value splits the set of possible
  starts.  The decisions are: whether the owner is the acting account,
  whether the owner is NULL, whether the quantity is at least 1, and
  whether the status is allowed.
* The summary lists, for each set of starts, the ending row, with start
  values passed through where they survive.

The summaries of one order are folded in piece order (a short list), giving
every piece its true starting row.  Each piece then replays its own updates
from that row, in parallel.
"""

from __future__ import annotations

import json

import pandas as pd

from ..functions.shipping import ship_with_tasks
from ..specs import STATUSES


class _Start:
    """Marks a component still equal to the piece's starting value."""

    def __repr__(self) -> str:
        return "START"


START = _Start()
VALID = frozenset(STATUSES)


def _quantity_ok(q) -> bool:
    return q is not None and q >= 1


def _status_ok(s) -> bool:
    return s is None or s in VALID


class Starts:
    """A set of possible starting rows, as a product of per-component sets.

    Owners: NULL if ``none`` is set, and non-NULL owners either in ``values``
    (``inside``) or outside them.  Quantity and status are described only by
    their validity, the only property of them that decisions read.
    """

    __slots__ = ("none", "inside", "values", "q", "s")

    def __init__(self, none=True, inside=False, values=frozenset(), q=frozenset((True, False)),
                 s=frozenset((True, False))):
        self.none, self.inside, self.values = none, inside, frozenset(values)
        self.q, self.s = frozenset(q), frozenset(s)

    def empty(self) -> bool:
        return (not self.q) or (not self.s) or (not self.none and self.inside and not self.values)

    def _owners(self, none, inside, values):
        return Starts(none, inside, values, self.q, self.s)

    def split_owner_is(self, actor):
        """(starts whose owner is ``actor``, the rest)."""
        has = (actor in self.values) if self.inside else (actor not in self.values)
        yes = self._owners(False, True, {actor} if has else set())
        if self.inside:
            no = self._owners(self.none, True, self.values - {actor})
        else:
            no = self._owners(self.none, False, self.values | {actor})
        return yes, no

    def split_owner_null(self):
        """(starts whose owner is NULL, the rest)."""
        return self._owners(self.none, True, set()) if self.none else self._owners(False, True, set()), \
            self._owners(False, self.inside, self.values)

    def split_quantity(self):
        return Starts(self.none, self.inside, self.values, self.q & {True}, self.s), \
            Starts(self.none, self.inside, self.values, self.q & {False}, self.s)

    def split_status(self):
        return Starts(self.none, self.inside, self.values, self.q, self.s & {True}), \
            Starts(self.none, self.inside, self.values, self.q, self.s & {False})

    def holds(self, owner, quantity, status) -> bool:
        if owner is None:
            owner_in = self.none
        else:
            owner_in = (owner in self.values) if self.inside else (owner not in self.values)
        return owner_in and (_quantity_ok(quantity) in self.q) and (_status_ok(status) in self.s)

    def to_json(self):
        return [self.none, self.inside, sorted(self.values), sorted(self.q), sorted(self.s)]

    @staticmethod
    def from_json(v) -> "Starts":
        return Starts(v[0], v[1], v[2], v[3], v[4])


def _branches(starts: Starts, state, update):
    """Apply one update to a symbolic row under a set of starts.

    Yields ``(starts, new_state)`` pairs whose start sets partition
    ``starts``; a refused or skipped update leaves the row as it was.
    """
    owner, qty, status = state
    actor, admin, u_qty, u_status, u_owner = update
    pending = [(starts, True)]
    if not admin:
        if owner is START:
            yes, no = starts.split_owner_is(actor) if actor is not None else (Starts(q=(), s=()), starts)
            if not no.empty():
                yield no, state
            if yes.empty():
                return
            pending = [(yes, True)]
            owner = actor
        elif actor is None or owner != actor:
            yield starts, state
            return
    new_q = qty if u_qty is None else u_qty
    new_s = status if u_status is None else u_status
    new_o = owner if u_owner is None else u_owner
    # Split on the validity of start values that the new row keeps.
    if new_q is START:
        pending = [(p, ok) for st, ok in pending for p in st.split_quantity() if not p.empty()]
        pending = [(p, ok and (True in p.q)) for p, ok in pending]
    else:
        pending = [(p, ok and _quantity_ok(new_q)) for p, ok in pending]
    if new_s is START:
        pending = [(p, ok) for st, ok in pending for p in st.split_status() if not p.empty()]
        pending = [(p, ok and (True in p.s)) for p, ok in pending]
    else:
        pending = [(p, ok and _status_ok(new_s)) for p, ok in pending]
    if not admin and new_o != actor:
        pending = [(p, False) for p, _ in pending]
    for p, ok in pending:
        if not ok:
            yield p, state
            continue
        if new_o is START:
            null, rest = p.split_owner_null()
            if not null.empty():
                yield null, (actor, new_q, new_s)
            if not rest.empty():
                yield rest, (START, new_q, new_s)
        else:
            yield p, ((new_o if new_o is not None else actor), new_q, new_s)


def _encode(state) -> list:
    return [[True, None] if v is START else [False, v] for v in state]


def _decode(end, row) -> tuple:
    return tuple(row[i] if is_start else v for i, (is_start, v) in enumerate(end))


def summarise_piece(updates) -> list:
    """The piece as a list of ``[starts, end_row]`` covering every possible starting row.

    Rows that have become fully concrete no longer depend on the start, so
    identical ones are carried as one state with a list of start sets.
    """
    groups = {(START, START, START): [Starts()]}
    for u in updates:
        nxt: dict = {}
        for state, starts_list in groups.items():
            if not any(v is START for v in state):
                _, new_state = next(_branches(Starts(), state, u))
                nxt.setdefault(new_state, []).extend(starts_list)
                continue
            for starts in starts_list:
                for part, new_state in _branches(starts, state, u):
                    nxt.setdefault(new_state, []).append(part)
        groups = nxt
    return [[starts.to_json(), _encode(state)] for state, lst in groups.items() for starts in lst]


def apply_summary(summary, row):
    """The row after a piece, given its row before."""
    owner, qty, status = row
    for starts, end in summary:
        if Starts.from_json(starts).holds(owner, qty, status):
            return _decode(end, row)
    raise AssertionError("piece summary does not cover its starting row")


def _clean(v):
    if v is None:
        return None
    try:
        return None if pd.isna(v) else v
    except (TypeError, ValueError):
        return v


def summaries(batches):
    """One JSON summary per (order, piece); rows arrive sorted by order, piece and update."""
    key, rows = None, []

    def summary() -> tuple:
        return (*key, json.dumps(summarise_piece(rows)))

    for pdf in batches:
        done = []
        cols = [pdf[c].tolist() for c in ("order_id", "piece", "acting_user_id", "_admin", "quantity", "status",
                                           "user_id")]
        for order_id, piece, actor, admin, u_qty, u_status, u_owner in zip(*cols):
            if (order_id, piece) != key:
                if key is not None:
                    done.append(summary())
                key, rows = (order_id, piece), []
            u_qty = _clean(u_qty)
            rows.append((_clean(actor), bool(admin), None if u_qty is None else int(u_qty), _clean(u_status),
                         _clean(u_owner)))
        yield pd.DataFrame(done, columns=["order_id", "piece", "summary"])
    if key is not None:
        yield pd.DataFrame([summary()], columns=["order_id", "piece", "summary"])


def piece_starts(batches):
    """Fold each order's piece summaries in piece order into each piece's starting row."""
    order, row = None, None
    for pdf in batches:
        out = []
        cols = [pdf[c].tolist() for c in ("order_id", "piece", "summary", "_owner", "_quantity", "_status")]
        for order_id, piece, summary, owner, qty, status in zip(*cols):
            if order_id != order:
                qty = _clean(qty)
                order, row = order_id, (_clean(owner), None if qty is None else int(qty), _clean(status))
            out.append((order_id, piece, row[0], row[1], row[2]))
            row = apply_summary(json.loads(summary), row)
        frame = pd.DataFrame(out, columns=["order_id", "piece", "start_owner", "start_quantity", "start_status"])
        frame["start_quantity"] = frame["start_quantity"].astype("Int32")
        yield frame


ship_with_tasks(__name__)
