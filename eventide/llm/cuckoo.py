"""A cuckoo filter that grows and forgets.

It answers "surely not seen" or "maybe seen" for 64-bit hashes and, unlike a
Bloom filter, lets them be removed again.  Each hash leaves a 16-bit mark in
one of two buckets of four; a mark and either bucket give the other one.
"""

from __future__ import annotations

from array import array

SLOTS = 4
MAX_MOVES = 200


class Layer:
    """One table of marks; 0 is a free slot."""

    def __init__(self, buckets: int, marks: array | None = None):
        self.mask = buckets - 1
        self.marks = marks if marks is not None else array("H", bytes(2 * SLOTS * buckets))

    def places(self, value: int) -> tuple[int, int, int]:
        mark = (value >> 48 & 0xFFFF) or 1
        first = value & self.mask
        return mark, first, first ^ (mark * 0x5BD1E995 & self.mask)

    def find(self, value: int) -> int:
        """Index of a slot that holds the mark of `value`, or -1."""
        mark, *both = self.places(value)
        for bucket in both:
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.marks[slot] == mark:
                    return slot
        return -1

    def add(self, value: int) -> bool:
        """Place the mark, moving others aside; undo the moves and say no when full."""
        mark, first, second = self.places(value)
        marks, moved = self.marks, []
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not marks[slot]:
                    marks[slot] = mark
                    return True
        bucket = second
        for turn in range(MAX_MOVES):
            slot = bucket * SLOTS + (turn + mark) % SLOTS
            moved.append((slot, marks[slot]))
            marks[slot], mark = mark, marks[slot]
            bucket ^= mark * 0x5BD1E995 & self.mask
            for free in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not marks[free]:
                    marks[free] = mark
                    return True
        for slot, old in reversed(moved):
            marks[slot] = old
        return False


class CuckooFilter:
    """Layers of doubling size; a new one starts when the last is full."""

    def __init__(self, buckets: int = 1 << 10):
        self.layers = [Layer(buckets)]

    def __contains__(self, value: int) -> bool:
        return any(layer.find(value) >= 0 for layer in self.layers)

    def add(self, value: int) -> None:
        while not self.layers[-1].add(value):
            self.layers.append(Layer(2 * (self.layers[-1].mask + 1)))

    def remove(self, value: int) -> None:
        """Take back one `add` of this value, which must have happened.

        When several layers hold its mark, all but one are marks of other
        values, and nothing tells which.  They all stay then, so that no other
        value is forgotten.
        """
        found = [(layer, slot) for layer in self.layers if (slot := layer.find(value)) >= 0]
        if len(found) == 1:
            layer, slot = found[0]
            layer.marks[slot] = 0

    def to_bytes(self) -> bytes:
        return b"".join((layer.mask + 1).to_bytes(8, "little") + layer.marks.tobytes()
                        for layer in self.layers)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        new, at = cls.__new__(cls), 0
        new.layers = []
        while at < len(data):
            buckets = int.from_bytes(data[at:at + 8], "little")
            end = at + 8 + 2 * SLOTS * buckets
            new.layers.append(Layer(buckets, array("H", data[at + 8:end])))
            at = end
        return new
