"""Lossless coding of token ids: order-0 to order-2 predictions mixed into one arithmetic code.

A block is coded on its own, with a model that starts empty. Its ids are dealt to
lanes, each a contiguous run with an own range coder; all lanes advance one id at a
time and share the adaptive model, which sees the ids of a step only after the step.
Encoder and decoder therefore always hold the same model, and every step is a few
array operations.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = b"IDM1"
STEPS = 256
WORD = np.uint64(16)
TOP, BOTTOM = np.uint64(1 << 48), np.uint64(1 << 40)
LOW_BITS = np.uint64((1 << 40) - 1)
# Share of the code space given to each prediction, in units of 1 / 4096.
MIX_BITS = np.uint64(12)
MIX = 1 << 12
SLOTS = 1 << 18
STEP_GAIN = 32
REFRESH = 4


class _Model:
    """Predictions of the next id from no, one and two preceding ids, and how far to trust each.

    An entry of the prediction tables holds four times the id plus its trust, from 0 to 3.
    """

    def __init__(self, lanes: int, size: int):
        self.size = size
        self.counts = np.ones(size, np.uint64)
        self.cumulative = np.arange(size + 1, dtype=np.uint64)
        # Small types keep the tables in the processor's cache.
        self.after_one = np.zeros(size + 1, np.int32)
        self.after_two = np.zeros(SLOTS, np.int32)
        self.one = np.full(lanes, size, np.int64)
        self.slot = np.zeros(lanes, np.int64)
        # Outcomes by trust in both predictions: order 2 right, only order 1 right, neither.
        self.outcomes = np.tile(np.array([1, 1, 6], np.int64), (32, 1))
        self.age = 0
        self._weigh()

    def _weigh(self) -> None:
        """Bounds of the three outcomes in the code space, for each state of trust."""
        total = self.outcomes.sum(axis=1)
        two = 1 + self.outcomes[:, 0] * (MIX - 3) // total
        both = two + 1 + self.outcomes[:, 1] * (MIX - 3) // total
        # In odd states both predictions are the same id, which takes both shares.
        two[1::2] = both[1::2]
        edges = np.stack([0 * two, two, both, 0 * two + MIX], axis=1).astype(np.uint64)
        self.two, self.both = edges[:, 1].copy(), edges[:, 2].copy()
        self.start, self.share = edges[:, :3].ravel(), np.diff(edges, axis=1).ravel()

    def predict(self, live: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids that two and one preceding ids predict, for the first ``live`` lanes."""
        two, one = self.after_two[self.slot[:live]], self.after_one[self.one[:live]]
        self.sure_two, self.sure_one = two & 3, one & 3
        self.first, self.second = two >> 2, one >> 2
        self.state = (8 * self.sure_two + 2 * self.sure_one + (self.first == self.second)).astype(np.int64)
        return self.first, self.second

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        live = len(ids)
        one, slot = self.one[:live], self.slot[:live]
        entry = 4 * ids
        self.after_one[one] = entry + np.minimum(self.sure_one + 1, 3) * (self.second == ids)
        self.after_two[slot] = entry + np.minimum(self.sure_two + 1, 3) * (self.first == ids)
        self.outcomes += np.bincount(outcome, minlength=96).reshape(32, 3)
        ids = ids.astype(np.int64)
        np.add.at(self.counts, ids, np.uint64(STEP_GAIN))
        self.slot[:live] = (one * 40503 + ids * 2654435761) & (SLOTS - 1)
        self.one[:live] = ids
        self.age += 1
        if self.age < 16 or self.age % REFRESH == 0:
            np.cumsum(self.counts, out=self.cumulative[1:])
            self._weigh()


def _lanes(n: int) -> tuple[np.ndarray, int]:
    """Length of each lane and the number of steps. Earlier lanes are never shorter than later ones."""
    lanes = max(1, -(-n // STEPS))
    sizes = np.full(lanes, n // lanes) + (np.arange(lanes) < n % lanes)
    return sizes, int(sizes[0]) if n else 0


def _full(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Lanes whose leading word is settled; a lane about to straddle one is cut short so that it settles."""
    settled = (low ^ (low + span)) < TOP
    tight = (span < BOTTOM) > settled
    if tight.any():
        span[tight] = (~low[tight] + np.uint64(1)) & LOW_BITS
        settled |= tight
    return np.flatnonzero(settled)


def encode_ids(ids: np.ndarray, size: int) -> bytes:
    """Code ids in ``[0, size)``; the block carries its length and a checksum."""
    n = len(ids)
    sizes, steps = _lanes(n)
    lanes, places = len(sizes), np.arange(steps) < sizes[:, None]
    model = _Model(lanes, size)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    words = np.zeros((lanes, 3 * steps + 8), np.uint16)
    used, every = np.zeros(lanes, np.int64), np.arange(lanes)
    # The ids of a step lie side by side; of the last step, only the longer lanes have one.
    grid = np.zeros((lanes, steps), np.int32)
    grid[places] = ids
    grid = np.ascontiguousarray(grid.T)
    for step in range(steps):
        live = lanes if step < steps - 1 else int(np.count_nonzero(sizes > step))
        now = grid[step, :live]
        first, second = model.predict(live)
        missed = now != first
        neither = missed & (now != second)
        outcome = 3 * model.state + missed + neither
        lo, sp = low[:live], span[:live]
        sp >>= MIX_BITS
        lo += sp * model.start[outcome]
        sp *= model.share[outcome]
        rest = np.flatnonzero(neither)
        x, part = now[rest], sp[rest] // model.cumulative[-1]
        before = model.cumulative[x]
        lo[rest] += part * before
        sp[rest] = part * (model.cumulative[x + 1] - before)
        out = _full(lo, sp)
        while len(out):
            head, size_left = lo[out], sp[out]
            at = used[out]
            words[out, at] = head >> np.uint64(48)
            used[out] = at + 1
            head <<= WORD
            size_left <<= WORD
            more = _full(head, size_left)
            lo[out], sp[out] = head, size_left
            out = out[more]
        model.learn(now, outcome)
    for shift in (48, 32, 16, 0) if n else ():
        words[np.arange(lanes), used] = low >> np.uint64(shift)
        used += 1
    body = used.astype("<u4").tobytes() + words[np.arange(words.shape[1]) < used[:, None]].astype("<u2").tobytes()
    head = np.array([n, size], "<u8").tobytes()
    return MAGIC + head + zlib.crc32(head + body).to_bytes(4, "little") + body


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if the block is damaged."""
    if block[:4] != MAGIC or len(block) < 24 or zlib.crc32(block[4:20] + block[24:]) != int.from_bytes(block[20:24], "little"):
        raise ValueError("damaged block of token ids")
    n, size = (int(x) for x in np.frombuffer(block, "<u8", 2, 4))
    sizes, steps = _lanes(n)
    lanes, places = len(sizes), np.arange(steps) < sizes[:, None]
    used = np.frombuffer(block, "<u4", lanes, 24).astype(np.int64)
    words = np.concatenate([np.frombuffer(block, "<u2", offset=24 + 4 * lanes), np.zeros(4, "<u2")]).astype(np.uint64)
    at = np.concatenate(([0], np.cumsum(used)[:-1]))
    if not n:
        return np.empty(0, np.int64)
    grid = np.zeros((steps, lanes), np.int32)
    model = _Model(lanes, size)
    low, span, code = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64), np.zeros(lanes, np.uint64)
    every = np.arange(lanes)
    for _ in range(4):
        code = (code << WORD) | words[at]
        at += 1
    for step in range(steps):
        live = lanes if step < steps - 1 else int(np.count_nonzero(sizes > step))
        first, second = model.predict(live)
        lo, sp, co = low[:live], span[:live], code[:live]
        sp >>= MIX_BITS
        place = co - lo
        missed = place >= sp * model.two[model.state]
        neither = place >= sp * model.both[model.state]
        outcome = 3 * model.state + missed + neither
        skipped = sp * model.start[outcome]
        lo += skipped
        place -= skipped
        sp *= model.share[outcome]
        now = first + (second - first) * missed
        rest = np.flatnonzero(neither)
        part = sp[rest] // model.cumulative[-1]
        target = place[rest] // part
        # In ascending order the search stays in the processor's cache.
        order = np.argsort(target)
        rest, part = rest[order], part[order]
        x = np.searchsorted(model.cumulative, target[order], "right") - 1
        now[rest] = x
        before = model.cumulative[x]
        lo[rest] += part * before
        sp[rest] = part * (model.cumulative[x + 1] - before)
        out = _full(lo, sp)
        while len(out):
            head, size_left = lo[out], sp[out]
            place = at[out]
            co[out] = (co[out] << WORD) | words[place]
            at[out] = place + 1
            head <<= WORD
            size_left <<= WORD
            more = _full(head, size_left)
            lo[out], sp[out] = head, size_left
            out = out[more]
        grid[step, :live] = now
        model.learn(now, outcome)
    return grid.T[places].astype(np.int64)
