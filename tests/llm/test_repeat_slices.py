"""Byte repeats in texts longer than what is looked at together."""

import numpy as np
import pyarrow as pa

from pathcredit.llm import repeats
from pathcredit.llm.words import texts


def test_slices_do_not_change_the_runs(monkeypatch):
    rng = np.random.default_rng(1)
    made_up = [rng.integers(97, 101, int(n)).astype(np.uint8).tobytes() for n in rng.integers(0, 9000, 100)]
    rows = next(texts(pa.array([*made_up, b"ab" * 900, b"a" * 3000], pa.binary())))
    whole = repeats.anchored_runs(rows, 400)
    hashes = repeats._content_hashes(rows.data, whole[0], whole[1] + 400)
    for size in (5000, 777):
        monkeypatch.setattr(repeats, "SLICE", size)
        assert all(np.array_equal(a, b) for a, b in zip(whole, repeats.anchored_runs(rows, 400), strict=True))
        assert np.array_equal(hashes, repeats._content_hashes(rows.data, whole[0], whole[1] + 400))
