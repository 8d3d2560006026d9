"""A context-mixing range coder for token ids.

A stream of ids is cut into blocks.  Every block starts from an empty model,
so it can be read on its own.  Blocks are coded side by side, one numpy lane
each.  Three predictions are mixed for each id: the id that last followed
the two ids before it (order 2), the id that last followed the one before it
(order 1), and how often each range of ids was used so far (order 0).  The
weights of the first two follow how often they were right.  All arithmetic
is on integers, so every machine decodes what any other wrote.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids of one block.
BLOCK_IDS = 2048
#: Blocks coded side by side at most; they bound the memory that a long stream takes.
LANES = 1024
_TABLE = 2048
_ONE = 1 << 16
_REFRESH = 128
#: The part of the range that order 0 always keeps: enough for one unit per bucket after BLOCK_IDS counts.
_LEAST_REST = 6000
_CONFIDENCE = 8


class _Lanes:
    """The state of the model in every lane."""

    def __init__(self, lanes: int, n_ids: int) -> None:
        self.base = np.arange(lanes) * _TABLE
        self.followers = np.zeros((2, lanes * _TABLE), np.int64)
        self.right = np.full((2, lanes * _CONFIDENCE), _ONE // 8, np.int64)
        self.width = -(-n_ids // 256)
        self.used = np.ones(lanes * 256, np.int64)
        self.lane256, self.lane257 = np.arange(lanes) * 256, np.arange(lanes) * 257
        self.lane_confidence = np.arange(lanes) * _CONFIDENCE
        self.one, self.two = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.step = 0
        self.refresh()

    def refresh(self) -> None:
        total = np.cumsum(self.used.reshape(-1, 256), axis=1)
        shares = np.zeros((len(total), 257), np.int64)
        shares[:, 1:] = total * _ONE // total[:, -1:]
        self.shares = shares.ravel()

    def predict(self) -> None:
        """Set the predicted ids and the borders between the three predictions' parts of the range."""
        mixed = (self.one * 40503 + self.two * 30011) >> 3
        self.slots = (self.base + (mixed & (_TABLE - 1)), self.base + (self.one * 40503 >> 4 & (_TABLE - 1)))
        held = [followers[slot] for followers, slot in zip(self.followers, self.slots)]
        self.guess = [h >> 3 for h in held]
        self.sure = [self.lane_confidence + (h & 7) for h in held]
        second, first = (right[sure] for right, sure in zip(self.right, self.sure))
        self.border2 = second * (_ONE - _LEAST_REST) >> 16
        self.border1 = self.border2 + ((_ONE - _LEAST_REST - self.border2) * first >> 16)
        self.rest = _ONE - self.border1

    def update(self, ids: np.ndarray) -> None:
        for followers, right, slot, guess, sure in zip(self.followers, self.right, self.slots, self.guess, self.sure):
            hit = guess == ids
            rate = right[sure]
            # Kept off both ends, so that every prediction has a part of the range.
            right[sure] = np.clip(rate + (np.where(hit, _ONE - rate, -rate) >> 4), 64, _ONE - 2048)
            confidence = np.where(hit, np.minimum((sure & 7) + 1, 7), 0)
            followers[slot] = ids << 3 | confidence
        self.used[self.lane256 + ids // self.width] += 2
        self.two, self.one = self.one, ids
        self.step += 1
        if self.step % _REFRESH == 0 or self.step in (16, 48):
            self.refresh()


def encode(ids: np.ndarray, n_ids: int, block: int = BLOCK_IDS) -> list[bytes]:
    """One payload for each block of ``ids`` (values below ``n_ids``), its CRC-32 first."""
    if not len(ids):
        return []
    if block > BLOCK_IDS:
        raise ValueError(f"a block holds {BLOCK_IDS} ids at most")
    if len(ids) > LANES * block:
        return [p for at in range(0, len(ids), LANES * block) for p in encode(ids[at:at + LANES * block], n_ids, block)]
    lanes = -(-len(ids) // block)
    steps = min(block, len(ids))
    grid = np.zeros(lanes * block, np.int64)
    grid[:len(ids)] = ids
    columns = np.ascontiguousarray(grid.reshape(lanes, block).T[:steps])
    lengths = np.full(lanes, block)
    lengths[-1] = len(ids) - (lanes - 1) * block
    model = _Lanes(lanes, n_ids)
    low, span = np.zeros(lanes, np.int64), np.full(lanes, (1 << 48) - 1, np.int64)
    digits = np.zeros((lanes, steps * 2 + 4), np.int64)
    flat, row = digits.ravel(), np.arange(lanes) * digits.shape[1]
    at = np.ones(lanes, np.int64)

    def put(start, size):
        nonlocal low, span
        part = span >> 16
        low = low + part * start
        span = part * size
        flat[row + at - 1] += low >> 48
        low &= (1 << 48) - 1
        full = np.flatnonzero(span < 1 << 32)
        flat[row[full] + at[full]] = low[full] >> 32
        low[full] = (low[full] & 0xFFFFFFFF) << 16
        span[full] <<= 16
        at[full] += 1

    ends = np.zeros(lanes, np.int64)
    for step in range(steps):
        symbols = columns[step]
        model.predict()
        bucket, inside = np.divmod(symbols, model.width)
        share = model.lane257 + bucket
        start = model.border1 + (model.rest * model.shares[share] >> 16)
        end = model.border1 + (model.rest * model.shares[share + 1] >> 16)
        hit2, hit1 = model.guess[0] == symbols, model.guess[1] == symbols
        direct = hit2 | hit1
        start = np.where(hit2, 0, np.where(hit1, model.border2, start))
        end = np.where(hit2, model.border2, np.where(hit1, model.border1, end))
        put(start, end - start)
        share = _ONE // model.width
        put(np.where(direct, 0, inside * share), np.where(direct, _ONE, share))
        model.update(symbols)
        if step + 1 == lengths[-1]:
            ends[-1] = at[-1] + 3
            last = digits[-1].copy()
            last[at[-1]:at[-1] + 3] = low[-1] >> 32, low[-1] >> 16 & 0xFFFF, low[-1] & 0xFFFF
    for i in range(3):
        flat[row + at + i] = low >> (32 - 16 * i) & 0xFFFF
    ends[:-1] = at[:-1] + 3
    digits[-1] = last
    while (over := digits >> 16).any():
        digits &= 0xFFFF
        digits[:, :-1] += over[:, 1:]
    payloads = (digits[i, 1:end].astype("<u2").tobytes() for i, end in enumerate(ends))
    return [zlib.crc32(p).to_bytes(4, "little") + p for p in payloads]


def decode(payloads: list[bytes], count: int, n_ids: int, block: int = BLOCK_IDS) -> np.ndarray:
    """The ``count`` ids that :func:`encode` turned into ``payloads``; a damaged block raises ValueError."""
    lanes = len(payloads)
    if not lanes:
        return np.empty(0, np.int64)
    if lanes > LANES:
        return np.concatenate([decode(payloads[at:at + LANES], min(count - at * block, LANES * block), n_ids, block)
                               for at in range(0, lanes, LANES)])
    for i, payload in enumerate(payloads):
        if zlib.crc32(payload[4:]).to_bytes(4, "little") != payload[:4]:
            raise ValueError(f"block {i} is damaged")
    steps = min(block, count)
    digits = np.zeros((lanes, steps * 2 + 8), np.int64)
    for i, payload in enumerate(payloads):
        values = np.frombuffer(payload, "<u2", offset=4)
        digits[i, :len(values)] = values
    flat, row = digits.ravel(), np.arange(lanes) * digits.shape[1]
    code = digits[:, 0] << 32 | digits[:, 1] << 16 | digits[:, 2]
    at = np.full(lanes, 3)
    span = np.full(lanes, (1 << 48) - 1, np.int64)
    model = _Lanes(lanes, n_ids)
    out = np.empty((steps, lanes), np.int64)

    def take(start, size):
        nonlocal code, span
        part = span >> 16
        code = code - part * start
        span = part * size
        full = np.flatnonzero(span < 1 << 32)
        code[full] = code[full] << 16 | flat[row[full] + np.minimum(at[full], digits.shape[1] - 1)]
        span[full] <<= 16
        at[full] += 1

    share_of_one = _ONE // model.width
    for step in range(steps):
        model.predict()
        value = np.minimum(code // (span >> 16), _ONE - 1)
        bucket = np.zeros(lanes, np.int64)
        for bit in (128, 64, 32, 16, 8, 4, 2, 1):
            ahead = model.border1 + (model.rest * model.shares[model.lane257 + bucket + bit] >> 16)
            bucket += np.where(ahead <= value, bit, 0)
        share = model.lane257 + bucket
        hit2 = value < model.border2
        hit1 = ~hit2 & (value < model.border1)
        direct = hit2 | hit1
        start = np.where(hit2, 0, np.where(hit1, model.border2, model.border1 + (model.rest * model.shares[share] >> 16)))
        end = np.where(hit2, model.border2, np.where(
            hit1, model.border1, model.border1 + (model.rest * model.shares[share + 1] >> 16)))
        take(start, end - start)
        inside = np.minimum(np.minimum(code // (span >> 16), _ONE - 1) // share_of_one, model.width - 1)
        take(np.where(direct, 0, inside * share_of_one), np.where(direct, _ONE, share_of_one))
        symbols = np.where(hit2, model.guess[0], np.where(hit1, model.guess[1], bucket * model.width + inside))
        model.update(symbols)
        out[step] = symbols
    return out.T.ravel()[:count]
