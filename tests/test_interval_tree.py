"""The interval tree against plain lists."""

import random
import time

from citaflow.operators.interval_tree import IntervalTree


def plain_slots(taken, first, last, length):
    slots = []
    for start, end in sorted(i for i in taken if i[0] < i[1] and i[1] > first and i[0] < last):
        while first + length <= min(start, last):
            slots.append(first)
            first += length
        first = max(first, end)
    while first + length <= last:
        slots.append(first)
        first += length
    return slots


def test_tree_answers_like_a_list():
    chance, tree, plain = random.Random(1), IntervalTree(), {}
    for _ in range(4000):
        name, start = f"e{chance.randrange(60)}", chance.randrange(500)
        if chance.random() < 0.4:
            assert tree.remove(name) == plain.pop(name, None)
        else:
            plain[name] = start, start + chance.randrange(-2, 40)
            tree.add(name, *plain[name])
        lo = chance.randrange(500)
        assert tree.is_free(lo, lo + 9) == all(b <= lo or a >= lo + 9 or a >= b for a, b in plain.values())
        assert list(tree.free_slots(50, 450, 7)) == plain_slots(plain.values(), 50, 450, 7)


def test_fifty_thousand_events_on_one_day():
    """All overlap each other or the next; every answer takes a few steps."""
    chance, tree, began = random.Random(2), IntervalTree(), time.time()
    for n in range(50_000):
        start = chance.randrange(36_000)
        tree.add(f"e{n}", start, start + chance.randrange(1, 600))
        tree.is_free(start + 10, start + 20)
    assert time.time() - began < 60
