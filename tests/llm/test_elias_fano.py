"""Encoded numbers read back exactly and are found exactly."""

from __future__ import annotations

import numpy as np
import pytest

from regiocusto.llm.elias_fano import Ascending, encode, map_arrays, save_arrays


@pytest.mark.parametrize("size, top", [(0, 1), (1, 1), (1, 2**63), (5, 5), (1000, 900), (1000, 2**20), (3000, 2**64 - 1)])
def test_round_trip_and_search(tmp_path, size, top):
    rng = np.random.default_rng(size)
    values = np.sort(rng.integers(0, top, size, dtype=np.uint64))
    path = str(tmp_path / "numbers")
    save_arrays(path, encode(values, "x"))
    save_arrays(path, encode(values, "x"))  # a repeated task changes nothing
    assert [p.name for p in tmp_path.iterdir()] == ["numbers"]
    numbers = Ascending(map_arrays(path), "x")
    at = rng.permutation(size)
    assert (numbers[at] == values[at]).all()
    wanted = np.concatenate((values, rng.integers(0, top, 500, dtype=np.uint64), values + np.uint64(1)))
    places = numbers.find(wanted)
    known = np.isin(wanted, values)
    assert (places[~known] == -1).all() and (values[places[known]] == wanted[known]).all()


def test_clustered_numbers(tmp_path):
    values = np.unique(np.concatenate([np.arange(5000), 2**40 + np.arange(7000), 2**50 + 3 * np.arange(100)])).astype(np.uint64)
    save_arrays(str(tmp_path / "n"), encode(values, "x"))
    assert (Ascending(map_arrays(str(tmp_path / "n")), "x").find(values) == np.arange(len(values))).all()
