"""Adaptive context-mixing range coder for token ids.

Ids are cut into blocks that are coded independently: each starts with an
empty model and carries its own checksum, so a damaged block is found and
spoils nothing else. All blocks of a call advance together, one id at a time,
as the lanes of numpy arrays. A lane's model is small, so that a thousand of them share the cost of each numpy call.

The probability of the next id mixes three predictions:

- order 0: how often each page of 256 ids, and each place on a page, came so far in the block, taken anew at
  growing intervals. The first pages hold the most frequent ids and count their places apart;
- order 1 and order 2: the id that last followed the same one or two ids. How much
  such a guess weighs is learned per block from how often guesses of equal standing were right.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_MAGIC = b"TID2"
_HEADER = struct.Struct("<4sIIIQ")  # magic, distinct ids, blocks, ids per block, ids
_LANES = 1024
_BLOCK_SIZES = (512, 16384)

_TOTAL_BITS = 28
_TOTAL = 1 << _TOTAL_BITS
_STATE_BITS = 62
_DIGIT_BITS = 32
_KEPT_BITS = _STATE_BITS - _DIGIT_BITS
_KEPT = (1 << _KEPT_BITS) - 1
_SHARE_BITS = 12  # pages share out 2^12, and so do the places on a page
_ORDER_0_BITS = 2 * _SHARE_BITS
_MOST_PAGES = 1 << (_SHARE_BITS - 1)
_OWN_PAGES = 7  # pages with counts of their own for their places; all others share one more set
_CONTEXT_BITS = 12
_TRUST_BITS = 3
_MAX_TRUST = (1 << _TRUST_BITS) - 1


def _sums(seen: np.ndarray, width: int) -> np.ndarray:
    """Running totals of the shares that the last axis' counts get, none of them zero, filled up to ``width`` + 1."""
    n = seen.shape[-1]
    counts = np.cumsum(seen * 16 + 1, axis=-1)
    sums = np.full((*seen.shape[:-1], width + 1), 1 << _SHARE_BITS, dtype=np.int32)
    sums[..., 0] = 0
    sums[..., 1 : n + 1] = counts * ((1 << _SHARE_BITS) - n) // counts[..., -1:] + np.arange(1, n + 1)
    return sums


def _last_within(sums: np.ndarray, place: np.ndarray, width: int, bound: np.ndarray) -> np.ndarray:
    """From each ``place`` on, the last of ``width`` (a power of two) ascending sums that does not exceed ``bound``."""
    while width > 1:
        width >>= 1
        place = np.where(sums[place + width] <= bound, place + width, place)
    return place


class _Model:
    """The predictions of all lanes for their next id."""

    def __init__(self, lanes: int, distinct: int):
        self.lanes, self.pages = lanes, (distinct + 255) >> 8
        self.width = 1 << (self.pages - 1).bit_length()
        lane = np.arange(lanes)
        self.page_row, self.place_row = lane * (self.width + 1), lane * ((_OWN_PAGES + 1) * 257)
        self._count(np.zeros((0, lanes), dtype=np.int32))
        both = np.stack([lane, lane + lanes])
        self.slots = both << _CONTEXT_BITS
        self.memory = np.zeros(2 * lanes << _CONTEXT_BITS, dtype=np.int32)  # guessed ids, each with the trust in it
        self.standing = both << _TRUST_BITS
        self.right = np.full(2 * lanes << _TRUST_BITS, 1 << 12, dtype=np.int64)  # of 2^16
        self.context = np.zeros((2, lanes), dtype=np.int64)
        self.last = np.zeros(lanes, dtype=np.int64)
        self.next_count = 64

    def _count(self, past: np.ndarray) -> None:
        """Set the order-0 shares by all ids so far."""
        page, lane = past >> 8, np.arange(self.lanes)
        seen = np.bincount((lane * self.pages + page).ravel(), minlength=self.lanes * self.pages)
        self.page_sums = _sums(seen.reshape(self.lanes, self.pages), self.width).ravel()
        kind = lane * (_OWN_PAGES + 1) + np.minimum(page, _OWN_PAGES)
        seen = np.bincount((kind << 8 | past & 255).ravel(), minlength=self.lanes * (_OWN_PAGES + 1) << 8)
        self.place_sums = _sums(seen.reshape(-1, 256), 256).ravel()

    def _order_0(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of the ids' intervals within what is left for order 0."""
        page = ids >> 8
        at = self.page_row + page
        low = self.page_sums[at]
        size = self.page_sums[at + 1] - low
        at = self.place_row + (np.minimum(page, _OWN_PAGES) * 257 + (ids & 255))
        low = low << _SHARE_BITS
        begin, end = low + size * self.place_sums[at], low + size * self.place_sums[at + 1]
        return begin * self.rest >> _ORDER_0_BITS, end * self.rest >> _ORDER_0_BITS

    def predict(self) -> None:
        """Set the guessed ids, their weights and what is left for order 0."""
        self.at = self.slots + self.context
        slot = self.memory[self.at]
        self.guess, self.known = slot >> _TRUST_BITS, slot & _MAX_TRUST
        self.by = self.standing + self.known
        self.rate = self.right[self.by]
        # Of 2^28, each guess gets 15/32 at most, so order 0 keeps a sixteenth.
        self.weight = self.rate * 1920
        self.rest = _TOTAL - self.weight[0] - self.weight[1]

    def share(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids' intervals begin within the total, and their sizes."""
        low, high = self._order_0(ids)
        self.hit = self.guess == ids
        below, same = (self.guess < ids) * self.weight, self.hit * self.weight
        return low + below[0] + below[1], high - low + same[0] + same[1]

    def find(self, target: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold ``target``."""
        other, weights = self.guess[::-1], self.weight[::-1]
        low, high = self._order_0(self.guess)
        start = low + (other < self.guess) * weights
        end = start + high - low + self.weight + (other == self.guess) * weights
        inside = (target >= start) & (target < end)
        found = np.where(inside[0], self.guess[0], self.guess[1])
        missing = np.flatnonzero(~(inside[0] | inside[1]))
        if len(missing):
            # Without the weights of the guesses below, order 0 alone decides.
            goal = (target - ((target >= end) * self.weight).sum(axis=0))[missing]
            bound = (((goal + 1) << _ORDER_0_BITS) - 1) // self.rest[missing]
            row = self.page_row[missing]
            at = _last_within(self.page_sums, row, self.width, bound >> _SHARE_BITS)
            # A damaged code can lead behind the last page.
            page = np.minimum(at - row, self.pages - 1)
            low = self.page_sums[row + page]
            within = (bound - (low << _SHARE_BITS)) // (self.page_sums[row + page + 1] - low)
            row = self.place_row[missing] + np.minimum(page, _OWN_PAGES) * 257
            found[missing] = page << 8 | _last_within(self.place_sums, row, 256, within) - row
        return found

    def learn(self, ids: np.ndarray, past: np.ndarray) -> None:
        """Take in the lanes' next ids, after ``share`` was asked for them; ``past`` holds all so far, one row a step."""
        hit, known = self.hit, self.known
        self.right[self.by] = self.rate + ((hit * (1 << 16) - self.rate) >> 5)
        trust = np.where(hit, np.minimum(known + 1, _MAX_TRUST), known >> 1)
        self.memory[self.at] = np.where(hit | (known < 2), ids, self.guess) << _TRUST_BITS | trust
        mixed = ids * np.int64(40503)
        self.context[0] = mixed >> 4
        self.context[1] = (mixed + self.last) >> 5
        self.context &= (1 << _CONTEXT_BITS) - 1
        self.last = ids * np.int64(30011)
        if len(past) == self.next_count:
            self.next_count *= 4
            self._count(past)


def _check_distinct(distinct: int) -> None:
    if not 0 < distinct <= _MOST_PAGES << 8:
        raise ValueError(f"ids must lie below {_MOST_PAGES << 8}")


def _encode_lanes(ids: np.ndarray, distinct: int) -> list[np.ndarray]:
    """The digits of every lane's code, each lane being one block."""
    lanes, steps = ids.shape
    ids = np.ascontiguousarray(ids.T)
    model = _Model(lanes, distinct)
    low, size = np.zeros(lanes, dtype=np.int64), np.full(lanes, 1 << _STATE_BITS, dtype=np.int64)
    digits, used = np.zeros((lanes, steps + 2), dtype=np.int64), np.zeros(lanes, dtype=np.int64)
    for step in range(steps):
        model.predict()
        start, share = model.share(ids[step])
        unit = size >> _TOTAL_BITS
        low += unit * start
        size = unit * share
        full = np.flatnonzero(size <= _KEPT)
        now = low[full]
        digits[full, used[full]] = now >> _KEPT_BITS
        low[full] = (now & _KEPT) << _DIGIT_BITS
        size[full] <<= _DIGIT_BITS
        used[full] += 1
        model.learn(ids[step], ids[: step + 1])
    for _ in range(2):
        digits[np.arange(lanes), used] = low >> _KEPT_BITS
        low = (low & _KEPT) << _DIGIT_BITS
        used += 1
    digits = digits[:, : used.max()]
    while True:  # a digit may have outgrown its bits: carry to the one before
        carry = digits >> _DIGIT_BITS
        if not carry.any():
            break
        digits &= (1 << _DIGIT_BITS) - 1
        digits[:, :-1] += carry[:, 1:]
    return [digits[lane, : used[lane]] for lane in range(lanes)]


def _decode_lanes(codes: list[np.ndarray], steps: int, distinct: int) -> np.ndarray:
    """The ids behind the digits of every lane."""
    lanes = len(codes)
    digits = np.zeros((lanes, max(map(len, codes)) + 3), dtype=np.int64)
    for lane, code in enumerate(codes):
        digits[lane, : len(code)] = code
    # The state holds two digits but for two bits, so later ones come in that much shifted.
    spare = 2 * _DIGIT_BITS - _STATE_BITS
    shifted = (digits[:, :-1] & ((1 << spare) - 1)) << (_DIGIT_BITS - spare) | digits[:, 1:] >> spare
    value = digits[:, 0] << _KEPT_BITS | digits[:, 1] >> spare
    used, size = np.ones(lanes, dtype=np.int64), np.full(lanes, 1 << _STATE_BITS, dtype=np.int64)
    ids = np.zeros((steps, lanes), dtype=np.int32)
    model = _Model(lanes, distinct)
    for step in range(steps):
        model.predict()
        unit = size >> _TOTAL_BITS
        now = ids[step] = model.find(np.clip(value // unit, 0, _TOTAL - 1))  # a damaged code can lie outside
        start, share = model.share(now)
        value -= unit * start
        size = unit * share
        full = np.flatnonzero(size <= _KEPT)
        value[full] = value[full] << _DIGIT_BITS | shifted[full, np.minimum(used[full], shifted.shape[1] - 1)]
        size[full] <<= _DIGIT_BITS
        used[full] += 1
        model.learn(now, ids[: step + 1])
    return ids.T


def _checksum(ids: np.ndarray, code: bytes) -> int:
    """The CRC-32 of a block's ids and their code, so that neither can change unnoticed."""
    return zlib.crc32(code, zlib.crc32(ids.tobytes()))


def compress(ids: np.ndarray, distinct: int) -> bytes:
    """Code ``ids``, all below ``distinct``, as one frame of independent blocks."""
    _check_distinct(distinct)
    ids = np.ascontiguousarray(ids, dtype="<u4")
    if len(ids) and int(ids.max()) >= distinct:
        raise ValueError("an id lies beyond the stated number of distinct ids")
    steps = int(np.clip(-(-len(ids) // _LANES), *_BLOCK_SIZES))
    blocks = -(-len(ids) // steps)
    sums, sizes, codes = [], [], []
    for at in range(0, blocks, _LANES):
        part = ids[at * steps : (at + _LANES) * steps]
        lanes = -(-len(part) // steps)
        padded = np.zeros(lanes * steps, dtype=np.int32)
        padded[: len(part)] = part
        for lane, digits in enumerate(_encode_lanes(padded.reshape(lanes, steps), distinct)):
            code = digits.astype("<u4").tobytes()
            sums.append(_checksum(part[lane * steps : (lane + 1) * steps], code))
            sizes.append(len(code))
            codes.append(code)
    head = _HEADER.pack(_MAGIC, distinct, blocks, steps, len(ids))
    return b"".join([head, np.array([sums, sizes], dtype="<u4").tobytes(), *codes])


def decompress(frame: bytes) -> np.ndarray:
    """The ids of a frame; raises ValueError when a block does not match its checksum."""
    magic, distinct, blocks, steps, count = _HEADER.unpack_from(frame)
    if magic != _MAGIC:
        raise ValueError("not a frame of token ids")
    sums, sizes = np.frombuffer(frame, dtype="<u4", count=2 * blocks, offset=_HEADER.size).reshape(2, blocks)
    ends = _HEADER.size + 8 * blocks + np.cumsum(sizes, dtype=np.int64)
    codes = [frame[end - size : end] for size, end in zip(sizes.tolist(), ends.tolist())]
    out = np.zeros(blocks * steps, dtype="<u4")
    for at in range(0, blocks, _LANES):
        digits = [np.frombuffer(code, dtype="<u4") for code in codes[at : at + _LANES]]
        out[at * steps : (at + len(digits)) * steps] = _decode_lanes(digits, steps, distinct).ravel()
    out = out[:count]
    for k, code in enumerate(codes):
        if _checksum(out[k * steps : (k + 1) * steps], code) != int(sums[k]):
            raise ValueError(f"block {k} is damaged")
    return out
