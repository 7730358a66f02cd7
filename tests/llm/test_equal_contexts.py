"""Surroundings of anchors count as equal only if their bytes are."""

import numpy as np

from ergwire.llm.suffix_dedup import equal_contexts


def test_contexts_that_only_share_a_hash_stay_apart():
    data = np.frombuffer(b"abcdabcdabceabcdxabce", np.uint8)
    starts, sizes = np.array([0, 4, 8, 12, 17, 0]), np.array([4, 4, 4, 4, 4, 3])
    left = np.array([1, 1, 1, 2, 1, 1])
    members, place, times = equal_contexts(np.full(6, 7, np.uint64), starts, left, sizes, data)
    assert place[0] == place[1] and place[2] == place[4]
    assert len(set(place.tolist())) == len(members) == 4
    assert sorted(times.tolist()) == [1, 1, 2, 2]
    assert all(place[member] == at for at, member in enumerate(members))


def test_no_contexts():
    none = np.empty(0, np.int64)
    assert [len(part) for part in equal_contexts(none, none, none, none, np.empty(0, np.uint8))] == [0, 0, 0]
