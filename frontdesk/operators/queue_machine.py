"""The queue of one clinic-day as a step function over its ordered commands.

This is the only order-dependent logic in the package.  Whether a call finds
someone, whether a skip hits a waiting token and where a new token lands all
depend on the effects of earlier commands, so one session's commands are
applied one at a time, in (ts, cmd_id) order.  Spark supplies the parallelism:
every session is an independent group (see ``operators.replay`` for the batch
job and ``streaming.queue`` for the stateful stream).

Rules, per command:

* Nothing but ``open_session`` is accepted before the session's first
  ``open_session`` (reason ``no_session``).  A repeated open is ignored.
* ``add_patient`` issues a token: id = the command id, number = next in the
  session's sequence, position = one past the last live position, or 1 when
  nobody is waiting or serving.
* ``call_next`` finishes the serving token (status done, duration = seconds
  since its call rounded half up, logged), then serves the waiting token with
  the lowest position.  A finish that would log 0 seconds voids the whole
  call (``zero_duration``).  In auto mode the average becomes the rounded
  mean of the last five logged durations, but only when a token was served.
* ``skip`` turns a waiting token into skipped; waiting tokens behind it move
  up one place.  Unknown numbers and tokens not waiting are rejected.
* ``no_show`` turns the serving token into a no-show; nothing is logged.
* ``requeue`` issues a new token at the tail for a skipped token, linked to
  it by ``requeued_from``; the skipped one stays skipped.
* ``set_avg_time`` sets the average and switches to manual mode for the rest
  of the day; seconds must be positive.
* ``close_session`` marks the session inactive and turns waiting tokens into
  no-shows; the serving token stays serving.  Later adds and calls are still
  accepted, and a later close moves the closing time.

Live tokens (waiting or serving) always hold consecutive positions, ordered
like their token numbers, so a token's position is the head position plus
its index in the live list.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import deque

ROLLING = 5  # durations in the rolling average
HALF_SECOND = 500_000

# Output record layout shared by the batch replay and the stream.
OUTPUT_FIELDS = (
    ("kind", "string"),          # token | consult | applied | ignored | reject | notify | session
    ("session_id", "bigint"),    # id of the session (its first open_session command), once opened
    ("cmd_id", "bigint"),        # command behind the row
    ("ts_us", "bigint"),         # command time; token: created_at; consult: recorded_at; session: opened_at
    ("action", "string"),
    ("reason", "string"),        # reject or ignore reason; notify: two_ahead | your_turn
    ("token_id", "bigint"),
    ("token_number", "int"),
    ("status", "string"),
    ("queue_order", "int"),
    ("called_us", "bigint"),
    ("done_us", "bigint"),
    ("ref_id", "bigint"),        # token: requeued_from; call: previous serving id; requeue: origin
    ("duration", "int"),         # consult: seconds; call: duration of the finished token
    ("avg", "int"),              # average after the command; session: final average
    ("mode", "string"),
    ("waiting", "int"),          # waiting tokens after the command
    ("ahead", "int"),            # live token at the end: live tokens with a lower number
    ("issued", "int"),           # session rows only from here on
    ("done", "int"),
    ("closes", "int"),
    ("first_close_us", "bigint"),
    ("close_us", "bigint"),
    ("active", "boolean"),
    ("patient_cmd", "bigint"),   # the add command that brought the token's patient
    ("estimate", "bigint"),      # token: seconds it was expected to wait when it was issued
)
OUTPUT_NAMES = tuple(n for n, _ in OUTPUT_FIELDS)
OUTPUT_DDL = ", ".join(f"{n} {t}" for n, t in OUTPUT_FIELDS)
_WIDTH = len(OUTPUT_FIELDS)
_IDX = {n: i for i, n in enumerate(OUTPUT_NAMES)}


def _row(**kv):
    r = [None] * _WIDTH
    for k, v in kv.items():
        r[_IDX[k]] = v
    return r


def round_seconds(micros: int) -> int:
    """Microseconds to seconds, halves away from zero."""
    if micros >= 0:
        return (micros + HALF_SECOND) // 1_000_000
    return -((-micros + HALF_SECOND) // 1_000_000)


def mean_half_up(total: int, n: int) -> int:
    return (2 * total + n) // (2 * n)


class SessionQueue:
    """State of one session; ``apply`` one command at a time in (ts, cmd_id) order."""

    __slots__ = (
        "seed", "opened", "session_id", "opened_us", "closes", "first_close_us", "close_us",
        "avg", "mode", "issued", "done_count", "recent", "recent_sum",
        "ids", "status", "qorder", "created", "called", "origin", "estimate", "by_number", "by_id",
        "live", "base", "serving", "last_key", "notified",
    )

    def __init__(self, seed: int):
        self.seed = int(seed)
        self.opened = False
        self.session_id = None
        self.opened_us = None
        self.closes = 0
        self.first_close_us = None
        self.close_us = None
        self.avg = int(seed)
        self.mode = "auto"
        self.issued = 0
        self.done_count = 0
        self.recent = deque(maxlen=ROLLING)
        self.recent_sum = 0
        # Per token, indexed by issue order (token number - 1).
        self.ids = []
        self.status = []
        self.qorder = []
        self.created = []
        self.called = []
        self.origin = []
        self.estimate = []
        self.by_number = {}
        self.by_id = {}
        # Live tokens by number; the serving token, when there is one, is first.
        self.live = []
        self.base = 1
        self.serving = -1
        self.last_key = None
        self.notified = []  # per token: whether its 'two ahead' notice was emitted

    # -- helpers ---------------------------------------------------------
    def _position(self, i: int) -> int:
        return self.base + bisect_left(self.live, i)

    def _waiting_count(self) -> int:
        return len(self.live) - (1 if self.serving >= 0 else 0)

    def _token_row(self, i: int, done_us):
        return _row(kind="token", token_id=self.ids[i], token_number=i + 1, status=self.status[i],
                    queue_order=self.qorder[i], ts_us=self.created[i], called_us=self.called[i],
                    done_us=done_us, ref_id=self.origin[i], patient_cmd=self.patient_cmd(i),
                    estimate=self.estimate[i])

    def patient_cmd(self, i: int) -> int:
        """The add command that brought token i's patient (followed back through requeues)."""
        o = self.origin[i]
        while o is not None:
            i = self.by_id[o]
            o = self.origin[i]
        return self.ids[i]

    def _notices(self, ts: int):
        """'two_ahead' for waiting tokens that just came within two places of the head."""
        out = []
        for i in self.live[:3]:
            if not self.notified[i] and self.status[i] == "waiting":
                self.notified[i] = True
                out.append(_row(kind="notify", cmd_id=self.ids[i], ts_us=ts, token_id=self.ids[i],
                                token_number=i + 1, reason="two_ahead", patient_cmd=self.patient_cmd(i)))
        return out

    def _issue(self, token_id: int, ts: int, origin):
        i = len(self.ids)
        pos = self.base + len(self.live) if self.live else 1
        if not self.live:
            self.base = 1
        self.ids.append(token_id)
        self.status.append("waiting")
        self.qorder.append(pos)
        self.created.append(ts)
        self.called.append(None)
        self.origin.append(origin)
        self.estimate.append(len(self.live) * self.avg)
        self.by_number[i + 1] = i
        self.by_id[token_id] = i
        self.notified.append(False)
        self.live.append(i)
        self.issued += 1
        return i, pos

    def _record(self, seconds: int):
        if len(self.recent) == ROLLING:
            self.recent_sum -= self.recent[0]
        self.recent.append(seconds)
        self.recent_sum += seconds

    # -- commands ----------------------------------------------------------
    def apply(self, cmd_id: int, ts: int, action: str, token_number, seconds, has_name: bool):
        """Apply one command; return the list of output records it produces."""
        key = (ts, cmd_id)
        if self.last_key is not None:
            if key == self.last_key:
                return []  # a repeated delivery of the command just applied
            if key < self.last_key:
                raise ValueError("commands of a session must arrive in (ts, cmd_id) order")
        self.last_key = key

        out = self._apply(cmd_id, ts, action, token_number, seconds, has_name)
        if self.live and out and out[-1][0] == "applied":
            out.extend(self._notices(ts))
        sid = self.session_id
        if sid is not None:
            for r in out:
                r[1] = sid
        return out

    def _apply(self, cmd_id, ts, action, token_number, seconds, has_name):
        def reject(reason, ref_id=None):
            return [_row(kind="reject", cmd_id=cmd_id, ts_us=ts, action=action, reason=reason, ref_id=ref_id)]

        if action == "open_session":
            if self.opened:
                return [_row(kind="ignored", cmd_id=cmd_id, ts_us=ts, action=action, reason="already_open")]
            self.opened = True
            self.session_id = cmd_id
            self.opened_us = ts
            return [_row(kind="applied", cmd_id=cmd_id, ts_us=ts, action=action, avg=self.avg,
                         mode=self.mode, waiting=0)]
        if not self.opened:
            return reject("no_session")

        if action == "add_patient":
            if not has_name:
                return reject("no_name")
            i, pos = self._issue(cmd_id, ts, None)
            return [_row(kind="applied", cmd_id=cmd_id, ts_us=ts, action=action, token_id=cmd_id,
                         token_number=i + 1, queue_order=pos, waiting=self._waiting_count(), patient_cmd=cmd_id)]

        if action == "call_next":
            out = []
            prev_id = prev_dur = None
            s = self.serving
            if s >= 0:
                dur = round_seconds(ts - self.called[s])
                if dur == 0:
                    return reject("zero_duration")
                self.status[s] = "done"
                self.done_count += 1
                self.live.pop(0)
                self.base += 1
                self.serving = -1
                self._record(dur)
                prev_id, prev_dur = self.ids[s], dur
                out.append(self._token_row(s, ts))
                out.append(_row(kind="consult", cmd_id=cmd_id, ts_us=ts, token_id=self.ids[s], duration=dur))
            called_id = called_no = None
            if self.live:
                h = self.live[0]
                self.status[h] = "serving"
                self.called[h] = ts
                self.serving = h
                called_id, called_no = self.ids[h], h + 1
                out.append(_row(kind="notify", cmd_id=cmd_id, ts_us=ts, token_id=called_id,
                                token_number=called_no, reason="your_turn", patient_cmd=self.patient_cmd(h)))
                if self.mode == "auto" and self.recent:
                    self.avg = mean_half_up(self.recent_sum, len(self.recent))
            out.append(_row(kind="applied", cmd_id=cmd_id, ts_us=ts, action=action, token_id=called_id,
                            token_number=called_no, ref_id=prev_id, duration=prev_dur,
                            patient_cmd=self.patient_cmd(self.serving) if called_id is not None else None,
                            avg=self.avg if called_id is not None else None,
                            waiting=self._waiting_count()))
            return out

        if action in ("skip", "no_show", "requeue"):
            if token_number is None:
                return reject("unknown_token" if action == "requeue" else "no_token_number")
            i = self.by_number.get(int(token_number))
            if i is None:
                return reject("unknown_token")
            st = self.status[i]
            if action == "skip":
                if st != "waiting":
                    return reject("not_waiting")
                pos = self._position(i)
                self.live.remove(i)
                self.status[i] = "skipped"
                self.qorder[i] = pos
                return [self._token_row(i, ts),
                        _row(kind="applied", cmd_id=cmd_id, ts_us=ts, action=action, token_id=self.ids[i],
                             token_number=i + 1, queue_order=pos, waiting=self._waiting_count(),
                             patient_cmd=self.patient_cmd(i))]
            if action == "no_show":
                if st != "serving":
                    return reject("not_serving")
                self.live.pop(0)
                self.base += 1
                self.serving = -1
                self.status[i] = "no_show"
                return [self._token_row(i, ts),
                        _row(kind="applied", cmd_id=cmd_id, ts_us=ts, action=action, token_id=self.ids[i],
                             token_number=i + 1, queue_order=self.qorder[i], waiting=self._waiting_count(),
                             patient_cmd=self.patient_cmd(i))]
            if st != "skipped":
                return reject("not_skipped", self.ids[i])
            j, pos = self._issue(cmd_id, ts, self.ids[i])
            return [_row(kind="applied", cmd_id=cmd_id, ts_us=ts, action=action, token_id=cmd_id,
                         token_number=j + 1, queue_order=pos, ref_id=self.ids[i],
                         waiting=self._waiting_count(), patient_cmd=self.patient_cmd(j))]

        if action == "set_avg_time":
            if seconds is None or seconds <= 0:
                return reject("bad_seconds")
            self.avg = int(seconds)
            self.mode = "manual"
            return [_row(kind="applied", cmd_id=cmd_id, ts_us=ts, action=action, avg=self.avg,
                         mode=self.mode, waiting=self._waiting_count())]

        if action == "close_session":
            out = []
            self.closes += 1
            if self.first_close_us is None:
                self.first_close_us = ts
            self.close_us = ts
            keep = []
            for i in self.live:
                if i == self.serving:
                    keep.append(i)
                    continue
                self.qorder[i] = self._position(i)
                self.status[i] = "no_show"
                out.append(self._token_row(i, ts))
            self.live = keep
            out.append(_row(kind="applied", cmd_id=cmd_id, ts_us=ts, action=action, waiting=0))
            return out

        return reject("unknown_action")

    def finish(self):
        """Rows of the tokens still live, and the session row (only for an opened session)."""
        out = []
        for k, i in enumerate(self.live):
            self.qorder[i] = self._position(i)
            r = self._token_row(i, None)
            r[_IDX["ahead"]] = k
            r[_IDX["avg"]] = self.avg
            r[_IDX["mode"]] = self.mode
            out.append(r)
        if self.opened:
            out.append(_row(kind="session", cmd_id=self.session_id, ts_us=self.opened_us, avg=self.avg,
                            mode=self.mode, waiting=self._waiting_count(), issued=self.issued,
                            done=self.done_count, closes=self.closes, first_close_us=self.first_close_us,
                            close_us=self.close_us, active=self.closes == 0))
        for r in out:
            r[1] = self.session_id
        return out

    # -- state for streaming -------------------------------------------------
    def to_json(self) -> str:
        return json.dumps({s: (list(getattr(self, s)) if s == "recent" else getattr(self, s))
                           for s in self.__slots__ if s not in ("by_number", "by_id")})

    @classmethod
    def from_json(cls, text: str) -> "SessionQueue":
        d = json.loads(text)
        q = cls(d["seed"])
        for k, v in d.items():
            if k == "recent":
                q.recent = deque(v, maxlen=ROLLING)
            elif k == "last_key":
                q.last_key = tuple(v) if v is not None else None
            else:
                setattr(q, k, v)
        q.by_number = {n + 1: n for n in range(len(q.ids))}
        q.by_id = {t: n for n, t in enumerate(q.ids)}
        return q
