"""Sources stay near their exact target weights, not only near rounded ones."""

from __future__ import annotations

import pytest

from audiscope.llm import mixing


@pytest.mark.parametrize("weights", [
    {"half": 5000.0, **{f"site {i}": 1.0 for i in range(5000)}},
    {"third": 1.0, "rest": 2.0},
    {"a": 1.0, "b": 1.0, None: 1.0},
])
def test_sources_stay_within_a_block_of_exact_weights(weights):
    parts = mixing.frame_parts(weights)
    total, slots = sum(weights.values()), sum(parts.values())
    for source, weight in weights.items():  # so no repetition of the frame moves a source away from its target
        assert parts[source] * total == weight * slots
    placed = dict.fromkeys(weights, 0)
    for source, _, _, _, slot in mixing.frame_schedule(parts):
        # A source is farthest ahead just after its block and farthest behind just before it.
        assert placed[source] > weights[source] / total * slot - 1 - 1e-6
        placed[source] += 1
        assert placed[source] < weights[source] / total * (slot + 1) + 1 + 1e-6
    assert placed == parts


def test_parts_are_less_than_one_slot_from_uneven_weights():
    weights = {i: (i + 1) ** 0.7 for i in range(37)}
    parts = mixing.frame_parts(weights)
    slots = sum(parts.values())
    assert slots <= mixing.FRAME
    assert all(abs(parts[i] - w / sum(weights.values()) * slots) < 1 for i, w in weights.items())
    assert mixing.frame_parts({"most": 1e9, "least": 1.0})["least"] == 1
