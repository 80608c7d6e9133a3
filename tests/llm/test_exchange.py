"""Tests for packing and unpacking the integers exchanged between blocks."""

import numpy as np

from roadtide.llm.exchange import (
    pack_columns,
    pack_integers,
    unpack_columns,
    unpack_integers,
)


def test_pack_integers_round_trips_all_magnitudes():
    values = [
        -(2**63),
        *(
            sign * (2**bits - offset)
            for bits in range(63)
            for offset in (0, 1)
            for sign in (1, -1)
        ),
    ]
    packed = pack_integers(np.array(values), np.array([0, 5, 5, len(values)]))
    assert [unpack_integers(packed[n : n + 1]).tolist() for n in range(3)] == [
        values[:5],
        [],
        values[5:],
    ]


def test_pack_columns_round_trips_all_bit_widths():
    columns = [[2**bits - 1, 0, 2**bits // 2] for bits in range(64)]
    packed = pack_columns(map(np.array, columns), np.array([0, 1, 1, 3]))
    assert [column.tolist() for column in unpack_columns(packed, 64)] == columns
    assert [column.tolist() for column in unpack_columns(packed[1:], 64)] == [
        column[1:] for column in columns
    ]
