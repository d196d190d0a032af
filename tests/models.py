"""Row-by-row models of the stateful operators, for small inputs."""

from __future__ import annotations

from collections import defaultdict


def rise_alerts_model(rows, timer, zero_resets=True):
    """rows: (key, clock, order, value) in any order; returns sorted (key, alert_at)."""
    by_key = defaultdict(list)
    for key, clock, order, value in rows:
        by_key[key].append((clock, order, value))
    out = []
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[0], r[1]))
        prev, deadline = 0.0, None
        for clock, _, v in items:
            if deadline is not None and deadline <= clock:
                out.append((key, deadline))
                deadline = None
            if v <= prev or (zero_resets and prev == 0):
                deadline = None
            elif deadline is None:
                deadline = clock + timer
            prev = v
        if deadline is not None:
            out.append((key, deadline))
    return sorted(out)


def jump_alerts_model(rows, threshold=10.0, initial=0.0, mode="previous_abs"):
    """rows: (key, order, value); returns sorted (order, value, previous) of alerting rows."""
    by_key = defaultdict(list)
    for key, order, value in rows:
        by_key[key].append((order, value))
    out = []
    for key, items in by_key.items():
        items.sort()
        prev = initial
        for order, v in items:
            if prev is not None:
                jump = v - abs(prev) if mode == "previous_abs" else abs(v - prev)
                if jump > threshold:
                    out.append((order, v, prev))
            prev = v
    return sorted(out)


def count_windows_model(rows, size, slide):
    """rows: (key, order, value); per key in order, on every slide-th row the sum of the last size values."""
    by_key = defaultdict(list)
    for key, order, value in rows:
        by_key[key].append((order, value))
    out = []
    for key, items in by_key.items():
        items.sort()
        values = [v for _, v in items]
        for n in range(1, len(values) + 1):
            if n % slide == 0:
                out.append((key, n // slide, sum(values[max(0, n - size):n])))
    return sorted(out, key=repr)


def lateness_model(rows, size, delay, allowed):
    """rows: (key, ts) in arrival order; every emission (key, start, firing, is_late, sorted set)."""
    best = None
    on_time, late_seen, emissions = defaultdict(set), defaultdict(list), []
    classified = []
    for key, ts in rows:
        wm = None if best is None else best - delay
        start = ts - ts % size
        end = start + size
        if wm is None or wm < end - 1:
            cls = "on"
        elif wm < end - 1 + allowed:
            cls = "late"
        else:
            cls = "drop"
        classified.append((key, ts, start, cls))
        best = ts if best is None else max(best, ts)
    for key, ts, start, cls in classified:
        if cls == "on":
            on_time[(key, start)].add(ts)
    for (key, start), s in on_time.items():
        emissions.append((key, start, 1, False, tuple(sorted(s))))
    for key, ts, start, cls in classified:
        if cls == "late":
            late_seen[(key, start)].append(ts)
            base = on_time.get((key, start), set())
            firing = len(late_seen[(key, start)]) + (1 if base else 0)
            emissions.append((key, start, firing, True, tuple(sorted(base | set(late_seen[(key, start)])))))
    return sorted(emissions)


def pairs_model(rows, within):
    """rows: (key, ts, id); every (a_id, b_id) with a before b by (ts, id) and b.ts - a.ts < within."""
    out = []
    for ka, ta, ia in rows:
        for kb, tb, ib in rows:
            if ka == kb and (ta, ia) < (tb, ib) and tb - ta < within:
                out.append((ia, ib))
    return sorted(out)


def sessions_model(rows, gap):
    """rows: (key, ts, id); per key sessions where a gap over ``gap`` starts a new one: (key, start, end, n)."""
    by_key = defaultdict(list)
    for key, ts, i in rows:
        by_key[key].append((ts, i))
    out = []
    for key, items in by_key.items():
        items.sort()
        start = last = items[0][0]
        n = 0
        for ts, _ in items:
            if ts - last > gap:
                out.append((key, start, last + gap, n))
                start, n = ts, 0
            last = ts
            n += 1
        out.append((key, start, last + gap, n))
    return sorted(out, key=repr)
