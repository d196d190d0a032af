"""Keyed processors for the stateful jobs; each keeps a few values per key."""

from __future__ import annotations

from typing import Iterable, Sequence

from tideline.streaming.keyed import KeyedProcessor, Timers


class RunningCount(KeyedProcessor):
    """Emit ``(*carry, count)`` for every record: the key's number of records so far."""

    def __init__(self, carry: Sequence[str]):
        self.carry = list(carry)

    def initial_state(self) -> dict:
        return {"n": 0}

    def process(self, key, row, state, timers) -> Iterable[tuple]:
        state["n"] += 1
        return [(*[row[c] for c in self.carry], state["n"])]


class JumpAlert(KeyedProcessor):
    """Alert when ``v - |prev| > threshold``; prev starts at ``initial``.

    Emits ``(*carry, previous)`` for each alerting record.
    """

    def __init__(self, value: str, carry: Sequence[str], threshold: float = 10.0, initial: float = 0.0):
        self.value, self.carry, self.threshold, self.initial = value, list(carry), threshold, initial

    def initial_state(self) -> dict:
        return {"prev": self.initial}

    def process(self, key, row, state, timers) -> Iterable[tuple]:
        v, p = row[self.value], state["prev"]
        state["prev"] = v
        if v - abs(p) > self.threshold:
            return [(*[row[c] for c in self.carry], p)]
        return ()


class RiseAlert(KeyedProcessor):
    """Alert when the value keeps rising for ``timer_us`` of the clock without a drop.

    A drop (``v <= prev``) or a zero previous value cancels the pending timer;
    a rise starts one if none is pending.  Emits ``(*key, deadline_us)``.
    """

    def __init__(self, value: str, timer_us: int = 1_000_000, zero_resets: bool = True):
        self.value, self.timer_us, self.zero_resets = value, timer_us, zero_resets

    def initial_state(self) -> dict:
        return {"prev": 0.0}

    def process(self, key, row, state, timers: Timers) -> Iterable[tuple]:
        v, p = row[self.value], state["prev"]
        if v <= p or (self.zero_resets and p == 0):
            timers.clear()
        elif not timers.pending:
            timers.register(row["_clock_us"] + self.timer_us)
        state["prev"] = v
        return ()

    def on_timer(self, key, when, state, timers) -> Iterable[tuple]:
        return [(*key, when)]


class CountWindow(KeyedProcessor):
    """On every ``slide``-th record of a key, emit the sum of its last ``size`` values.

    With ``slide == size`` these are tumbling blocks and an incomplete block
    never fires.  Emits ``(*key, firing, total)``; state holds at most ``size``
    values.
    """

    def __init__(self, size: int, slide: int, value: str | None = None):
        self.size, self.slide, self.value = size, slide, value

    def initial_state(self) -> dict:
        return {"n": 0, "last": []}

    def process(self, key, row, state, timers) -> Iterable[tuple]:
        v = row[self.value] if self.value else 1
        state["n"] += 1
        state["last"] = (state["last"] + [v])[-self.size:]
        if state["n"] % self.slide == 0:
            return [(*key, state["n"] // self.slide, sum(state["last"]))]
        return ()


class FirstSeen(KeyedProcessor):
    """Emit ``(*key, *carry)`` for the first record of each key, then nothing."""

    def __init__(self, carry: Sequence[str]):
        self.carry = list(carry)

    def initial_state(self) -> dict:
        return {"seen": False}

    def process(self, key, row, state, timers) -> Iterable[tuple]:
        if state["seen"]:
            return ()
        state["seen"] = True
        return [(*key, *[row[c] for c in self.carry])]
