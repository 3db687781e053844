"""Stateful stream processing (``transformWithStateInPandas``).

State lives in Spark's state store and is checkpointed with the query. Each
rule keeps only what it needs per key -- a last row, an open period, pending
creates, a counter -- and frees it when the key is done.

A call of a processor and every access to its state cost milliseconds, many
times more than a rule itself. So keys are hashed into :data:`GROUPS` groups,
and a group is one key to Spark: its state is read and written once per
micro-batch, and its timer is that of the key that is due first.

Event-time rules that depend on the order of rows (pattern matching, bursts,
create-then-pay) cannot trust arrival order. Those rules buffer rows and
release them only once the watermark has passed them; rows older than the
watermark can no longer arrive (Spark drops them as late), so the released
rows are processed in exact ``(time, seq)`` order, as the batch jobs do.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from shopstream.functions.timecols import micros, ts_from_micros

US = 1000  # microseconds per millisecond
GROUPS = 512


class Rule:
    """What happens to one key. Its state is made of lists, numbers, strings and None; None is no state.

    Rows are tuples of the columns ``fields``, results tuples of the output columns
    after the key. Times are epoch microseconds.
    """

    fields: tuple[str, ...] = ()

    def on_rows(self, state, rows: list[tuple], watermark_us: int) -> tuple[object, list[tuple]]:
        """The new state, and results, after rows have arrived."""
        raise NotImplementedError

    def due(self, state) -> int | None:
        """When :meth:`on_time` must run, in epoch milliseconds."""
        return None

    def on_time(self, state, watermark_us: int) -> tuple[object, list[tuple]]:
        """The new state, and results, once the watermark has passed the due time."""
        return state, []


class _Grouped(StatefulProcessor):
    """Applies a rule to every key of a group."""

    def __init__(self, rule: Rule, columns: list[str], timed: bool):
        self.rule, self.columns, self.timed = rule, columns, timed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.kept = handle.getValueState("keys", "states string")

    def _keep(self, states: dict) -> None:
        states = {key: state for key, state in states.items() if state is not None}
        if states:
            self.kept.update((json.dumps(list(states.items())),))
        else:
            self.kept.clear()
        if self.timed:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            due = [at for at in map(self.rule.due, states.values()) if at is not None]
            if due:
                self.handle.registerTimer(min(due))

    def _states(self) -> dict:
        kept = self.kept.get()
        return dict(json.loads(kept[0])) if kept else {}

    def _frame(self, results: list[tuple]) -> Iterator[pd.DataFrame]:
        if results:
            yield pd.DataFrame(results, columns=self.columns, dtype=object)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived: dict = {}
        for some in rows:
            # By place: Spark may give a renamed column its old name back.
            for name, *row in some.iloc[:, 1:2 + len(self.rule.fields)].itertuples(index=False, name=None):
                arrived.setdefault(name, []).append(tuple(row))
        now = timerValues.getCurrentWatermarkInMs() * US if self.timed else 0
        states, results = self._states(), []
        for name, new in arrived.items():
            states[name], found = self.rule.on_rows(states.get(name), new, now)
            results += [(name, *f) for f in found]
        self._keep(states)
        yield from self._frame(results)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now, expired = timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs()
        states, results = self._states(), []
        for name, state in states.items():
            due = self.rule.due(state)
            if due is not None and (due < now or due <= expired):
                states[name], found = self.rule.on_time(state, now * US)
                results += [(name, *f) for f in found]
        self._keep(states)
        yield from self._frame(results)

    def close(self) -> None:
        pass


def per_key(rows: DataFrame, key: str, rule: Rule, schema: str, timed: bool = True, drop_late: bool = False) -> DataFrame:
    """Apply ``rule`` to the rows of every ``key``, the first column of ``schema``; event time is column ``ts``.

    Rules see and return times as epoch microseconds, in column ``us`` and in the
    timestamp columns of ``schema``, so results do not depend on the session's
    time zone. Spark drops rows behind the watermark only where the operator's
    input has an event-time column; it stays in only with ``drop_late``.
    """
    # Keys travel as strings: pandas would turn whole numbers beside a NULL into floats.
    group, name = F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias("_group"), F.col(key).cast("string").alias("_key")
    rows = rows.withColumn("us", micros("ts")).select(group, name, *rule.fields, *(["ts"] if drop_late else []))
    fields = [c.strip().rsplit(" ", 1) for c in schema.split(",")]
    plain = {key: "string", **{name: "long" for name, kind in fields if kind == "timestamp"}}
    out = rows.groupBy("_group").transformWithStateInPandas(
        _Grouped(rule, [name for name, _ in fields], timed),
        ", ".join(f"{name} {plain.get(name, kind)}" for name, kind in fields), "append", "EventTime" if timed else "None")
    return out.select(*[(ts_from_micros(F.col(name)) if kind == "timestamp" else F.col(name).cast(kind)).alias(name)
                        for name, kind in fields])


# ---------------------------------------------------------------------------
# Login failures in arrival order


ALERT_SCHEMA = ("user_id long, first_fail_seq long, first_fail_ts timestamp, "
                "last_fail_seq long, last_fail_ts timestamp")


class ArrivalFailAlerts(Rule):
    """Per user: compare each row (in ``seq`` order) with the user's previous row,
    which is kept as state across micro-batches."""

    fields = ("us", "seq", "fail")

    def __init__(self, within_us: int):
        self.within_us = within_us

    def on_rows(self, state, rows, watermark_us):
        out = []
        for row in sorted(rows, key=lambda r: r[1]):
            if state is not None and row[2] and state[2] and row[0] < state[0] + self.within_us:
                out.append((state[1], state[0], row[1], row[0]))
            state = row
        return state, out


# ---------------------------------------------------------------------------
# Event-time ordered release


class OrderedRelease(Rule):
    """Buffer rows until the watermark passes them, then hand them over in order.

    Subclasses define :meth:`released` (rows sorted by time then ``seq``) and
    optionally :meth:`passed`, called after each release, e.g. to close periods
    that ended before the watermark. Both take and return the subclass's own state.
    """

    def released(self, own, rows: list[tuple]) -> tuple[object, list[tuple]]:
        raise NotImplementedError

    def passed(self, own, watermark_us: int) -> tuple[object, list[tuple]]:
        return own, []

    def deadline_us(self, own) -> int | None:
        """An event time (besides buffered rows) at which :meth:`passed` must run."""
        return None

    def on_rows(self, state, rows, watermark_us):
        buffered, own = state or ([], None)
        buffered, out = [*buffered, *rows], []
        ready = sorted((b for b in buffered if b[0] < watermark_us), key=lambda b: (b[0], b[1]))
        if ready:
            own, out = self.released(own, ready)
        own, more = self.passed(own, watermark_us)
        keep = [b for b in buffered if b[0] >= watermark_us]
        return ([keep, own] if keep or own is not None else None), out + more

    def due(self, state):
        if state is None:
            return None
        deadline = None if state[1] is None else self.deadline_us(state[1])
        times = [b[0] for b in state[0]] + ([] if deadline is None else [deadline])
        return min(times) // US + 1 if times else None

    def on_time(self, state, watermark_us):
        return self.on_rows(state, [], watermark_us)


class EventFailPattern(OrderedRelease):
    """Consecutive failures (event order) less than ``within`` apart; state: the last released row."""

    fields = ("us", "seq", "fail")

    def __init__(self, within_us: int):
        self.within_us = within_us

    def released(self, own, rows):
        out = []
        for row in rows:
            if own is not None and own[2] and row[2] and row[0] - own[0] < self.within_us:
                out.append((own[1], own[0], row[1], row[0]))
            own = row
        return own, out


BURST_SCHEMA = "user_id long, first_fail_ts timestamp, last_fail_ts timestamp, fails long"


class FailBursts(OrderedRelease):
    """Failure bursts: a failure opens ``[t, t + within)``; failures inside add to it, any
    other event inside cancels it; the first later row at or after the end, or the
    watermark passing the end, closes it with an alert when it holds ``min_fails``.
    State: the open period's first and last failure and their number."""

    fields = ("us", "seq", "fail")

    def __init__(self, within_us: int, min_fails: int):
        self.within_us, self.min_fails = within_us, min_fails

    def _alert(self, period) -> list[tuple]:
        return [tuple(period)] if period[2] >= self.min_fails else []

    def released(self, own, rows):
        out = []
        for us, _, fail in rows:
            if own is not None and us >= own[0] + self.within_us:
                out += self._alert(own)
                own = None
            if own is not None:
                own = (own[0], us, own[2] + 1) if fail else None
            elif fail:
                own = (us, us, 1)
        return own, out

    def passed(self, own, watermark_us):
        if own is not None and own[0] + self.within_us <= watermark_us:
            return None, self._alert(own)
        return own, []

    def deadline_us(self, own):
        return own[0] + self.within_us


PATTERN_SCHEMA = "order_id long, create_seq long, create_ts timestamp, pay_ts timestamp, status string"


class CreateThenPay(OrderedRelease):
    """Each create takes the first later pay of its order: ``paid`` when under ``within``,
    else ``timeout`` (emitted once the watermark passes create + ``within``).
    State: time and ``seq`` of the creates still waiting for a pay."""

    fields = ("us", "seq", "is_pay")

    def __init__(self, within_us: int):
        self.within_us = within_us

    def released(self, own, rows):
        waiting, out = list(own or []), []
        for us, seq, is_pay in rows:
            if is_pay:
                for at, create in waiting:
                    ok = us - at < self.within_us
                    out.append((create, at, us if ok else None, "paid" if ok else "timeout"))
                waiting = []
            else:
                waiting.append((us, seq))
        return waiting or None, out

    def passed(self, own, watermark_us):
        waiting = own or []
        expired = [(seq, us, None, "timeout") for us, seq in waiting if us + self.within_us <= watermark_us]
        return [c for c in waiting if c[0] + self.within_us > watermark_us] or None, expired

    def deadline_us(self, own):
        return min(us for us, _ in own) + self.within_us


# ---------------------------------------------------------------------------
# Order outcomes with timers


class _FirstCreatePay(Rule):
    """Keeps the earliest create and pay time seen per order, whether its result was
    emitted, and when it is due. An order that was emitted is remembered for ``retain``
    more, so that repeated events do not emit it again."""

    fields = ("us", "is_pay")

    def __init__(self, retain_us: int):
        self.retain_us = retain_us

    def first_times(self, state, rows) -> tuple[int | None, int | None, int | None]:
        """Earliest create and pay so far, and the due time."""
        create, pay, _, due = state or (None, None, False, None)
        for us, is_pay in rows:
            if is_pay:
                pay = us if pay is None else min(pay, us)
            else:
                create = us if create is None else min(create, us)
        return create, pay, due

    def emitted(self, create: int | None, pay: int | None, now_us: int) -> tuple:
        return create, pay, True, (now_us + self.retain_us) // US

    def due(self, state):
        return None if state is None else state[3]


STATUS_SCHEMA = "order_id long, create_ts timestamp, pay_ts timestamp, status string"


class OrderOutcome(_FirstCreatePay):
    """Emit once both a create and a pay were seen, or when the watermark passes the
    order's first event plus ``grace``."""

    def __init__(self, timeout_us: int, grace_us: int):
        super().__init__(grace_us)
        self.timeout_us, self.grace_us = timeout_us, grace_us

    def _outcome(self, create, pay) -> tuple:
        if create is None:
            status = "pay_without_create"
        elif pay is None:
            status = "timeout"
        else:
            status = "paid" if pay < create + self.timeout_us else "paid_late"
        return create, pay, status

    def on_rows(self, state, rows, watermark_us):
        if state is not None and state[2]:
            return state, []
        create, pay, due = self.first_times(state, rows)
        if create is not None and pay is not None:
            return self.emitted(create, pay, max(create, pay, watermark_us)), [self._outcome(create, pay)]
        if due is None:
            due = ((pay if create is None else create) + self.grace_us) // US
        return (create, pay, False, due), []

    def on_time(self, state, watermark_us):
        create, pay, done, _ = state
        return (None, []) if done else (self.emitted(create, pay, watermark_us), [self._outcome(create, pay)])


VERDICT_SCHEMA = "order_id long, deadline timestamp, status string"


class DeadlineVerdict(_FirstCreatePay):
    """A timer at the earliest create plus ``timeout`` emits ``paid`` (earliest pay before
    the deadline) or ``timeout``. A pay seen before any create only waits."""

    def __init__(self, timeout_us: int, retain_us: int):
        super().__init__(retain_us)
        self.timeout_us = timeout_us

    def on_rows(self, state, rows, watermark_us):
        if state is not None and state[2]:
            return state, []
        create, pay, _ = self.first_times(state, rows)
        return (create, pay, False, None if create is None else (create + self.timeout_us) // US), []

    def on_time(self, state, watermark_us):
        create, pay, done, _ = state
        if done:
            return None, []
        deadline = create + self.timeout_us
        paid = pay is not None and pay < deadline
        return self.emitted(create, pay, watermark_us), [(deadline, "paid" if paid else "timeout")]


# ---------------------------------------------------------------------------
# Payment reconciliation


RECONCILE_SCHEMA = ("tx_id string, order_id long, pay_ts timestamp, pay_channel string, "
                    "receipt_ts timestamp, status string")
PAY_SIDE, RECEIPT_SIDE = "pay", "receipt"


class Reconcile(Rule):
    """One-to-one reconciliation of pays and receipts per transaction id.

    Input rows carry ``side`` (``pay`` or ``receipt``) and, as ``value``, the order or
    the pay channel. Per side the first row to arrive is kept -- within a
    micro-batch the earliest by time, then ``seq`` -- and later rows of that side
    are ignored. Once both sides are kept the outcome is final: ``matched`` when
    they are at most ``tolerance`` apart either way, else one unmatched row per
    side. A side still alone when the watermark passes its time plus ``tolerance``
    is reported unmatched. A reported side is remembered for ``retain`` more, so
    its repeats stay ignored, and then freed.

    State: per side its time, its value and whether it was reported.
    """

    fields = ("us", "seq", "side", "value")

    def __init__(self, tolerance_us: int, retain_us: int, matched: str, unmatched_pay: str,
                 unmatched_receipt: str):
        self.tolerance_us, self.retain_us = tolerance_us, retain_us
        self.matched, self.unmatched = matched, (unmatched_pay, unmatched_receipt)

    def _row(self, pay, receipt, status) -> tuple:
        pay, receipt = pay or (None, None), receipt or (None, None)
        return None if pay[1] is None else int(pay[1]), pay[0], receipt[1], receipt[0], status

    def _alone(self, sides, at: int) -> tuple:
        return self._row(*[kept if i == at else None for i, kept in enumerate(sides)], self.unmatched[at])

    def _ends(self, kept) -> int:
        return kept[0] + self.tolerance_us + (self.retain_us if kept[2] else 0)

    def on_rows(self, state, rows, watermark_us):
        sides = list(state or (None, None))
        for us, _, side, value in sorted(rows, key=lambda r: r[:2]):
            at = (PAY_SIDE, RECEIPT_SIDE).index(side)
            if sides[at] is None:
                sides[at] = (us, value, False)
        pay, receipt = sides
        if pay is None or receipt is None:
            return sides, []
        if not pay[2] and not receipt[2] and abs(pay[0] - receipt[0]) <= self.tolerance_us:
            out = [self._row(pay, receipt, self.matched)]
        else:  # too far apart, or one side was already reported alone
            out = [self._alone(sides, at) for at, kept in enumerate(sides) if not kept[2]]
        return [(us, value, True) for us, value, _ in sides], out

    def due(self, state):
        return None if state is None else min(-(-self._ends(kept) // US) for kept in state if kept is not None)

    def on_time(self, state, watermark_us):
        sides, out = list(state), []
        for at, kept in enumerate(state):
            if kept is not None and self._ends(kept) <= watermark_us:
                if not kept[2]:
                    out.append(self._alone(state, at))
                sides[at] = None if kept[2] else (kept[0], kept[1], True)
        return (sides if any(sides) else None), out
