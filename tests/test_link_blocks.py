"""Graphs kept in blocks: what is sent between blocks, and which links are kept."""

import numpy as np

from tessera.operators import link_blocks as lb


def test_packed_numbers_come_back():
    for numbers in ([], [0, 255], [256, 3], [2**32 - 1, 0], [2**40]):
        assert lb.unpack(lb.pack(np.array(numbers, "i8"))).tolist() == numbers


def test_packed_numbers_leave_out_high_bytes():
    """One large number does not make all others take as much room."""
    numbers = np.random.default_rng(1).integers(0, 2**16, 50_000)
    numbers[7] = 2**31
    assert len(lb.pack(numbers)) < 2.1 * len(numbers)
    assert lb.unpack(lb.pack(numbers)).tolist() == numbers.tolist()
