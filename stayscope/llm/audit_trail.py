"""Edit sequences that share their beginnings, compared without being written out.

Each step points at the step before it, so a search that keeps several open
sequences stores what they have in common once. A step also knows its
ancestors 1, 2, 4, ... steps back and a hash of all letters up to it: two
sequences are compared by jumping to where their hashes part.
"""

from __future__ import annotations

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Step:
    """One letter after the sequence that ends in ``before``."""

    __slots__ = ("letter", "depth", "digest", "back")

    def __init__(self, before: Step | None, letter: str = ""):
        self.letter = letter
        if before is None:
            self.depth, self.digest, self.back = 0, 0, ()
            return
        self.depth = before.depth + 1
        self.digest = (before.digest * _BASE + ord(letter)) % _PRIME
        back, i = [before], 0
        while len(back[i].back) > i:
            back.append(back[i].back[i])
            i += 1
        self.back = tuple(back)


def letters(step: Step, since: int = 0) -> str:
    """The letters up to ``step``, without the first ``since``."""
    out = []
    while step.depth > since:
        out.append(step.letter)
        step = step.back[0]
    return "".join(reversed(out))


def _rise(step: Step, depth: int) -> Step:
    while step.depth > depth:
        step = step.back[(step.depth - depth).bit_length() - 1]
    return step


def fork(a: Step, b: Step) -> tuple[Step, Step]:
    """The first steps in which two sequences differ; if one begins with the
    other, or both are equal, their steps at the shorter one's end."""
    depth = min(a.depth, b.depth)
    a, b = _rise(a, depth), _rise(b, depth)
    if a.digest != b.digest:
        for i in range(len(a.back) - 1, -1, -1):
            if i < len(a.back) and a.back[i].digest != b.back[i].digest:
                a, b = a.back[i], b.back[i]
    return a, b


def precedes(a: Step, b: Step) -> bool:
    """Whether the letters of ``a`` come before those of ``b`` in ASCII order."""
    x, y = fork(a, b)
    parted = x.digest != y.digest
    shared = (x.back[0], y.back[0]) if parted else (x, y)
    # Equal hashes prove nothing until the steps are the same or spell the same.
    if shared[0] is not shared[1] and letters(shared[0]) != letters(shared[1]):
        return letters(a) < letters(b)
    return x.letter < y.letter if parted else a.depth < b.depth


def settle(ends: list[Step]) -> tuple[str, list[Step]]:
    """Cut off what all sequences begin with: these letters, and the sequences
    that remain."""
    root = ends[0]
    for end in ends[1:]:
        x, y = fork(root, end)
        root = x if x is y else x.back[0]
    # Only steps that all ends share may go, whatever their hashes say.
    if any(_rise(end, root.depth) is not root for end in ends):
        return "", ends
    fresh = {id(root): Step(None)}

    def renew(step: Step) -> Step:
        chain = []
        while id(step) not in fresh:
            chain.append(step)
            step = step.back[0]
        copy = fresh[id(step)]
        for old in reversed(chain):
            copy = fresh[id(old)] = Step(copy, old.letter)
        return copy

    return letters(root), [renew(end) for end in ends]
