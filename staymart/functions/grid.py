"""Spatial keys for points and cells on an integer grid."""

from __future__ import annotations


def z_order(y: str, x: str) -> str:
    """Interleave the bits of two integers in [0, 2^31), so that each quadtree cell is a contiguous key range.

    Parsing a binary string as base 4 inserts a zero bit before each digit.
    """
    return f"(2 * bigint(conv(bin({y}), 4, 10)) + bigint(conv(bin({x}), 4, 10)))"


def cell_key(y: str, x: str) -> str:
    """Pack two signed 32-bit coordinates into one bigint that sorts by ``y``, then ``x``."""
    return f"(shiftleft(bigint({y}), 32) + {x} + {2**31})"


def cell_y(key: str) -> str:
    """Extract the ``y`` coordinate from a :func:`cell_key`."""
    return f"int(shiftright({key}, 32))"


def cell_x(key: str) -> str:
    """Extract the ``x`` coordinate from a :func:`cell_key`."""
    return f"int(({key} & {2**32 - 1}) - {2**31})"
