"""Test that the per-match cost of chaining stays low for repeated lines."""

from reelmart.llm import chaining
from reelmart.llm.chaining import Match, PrefixMaximum, chain_scores


def test_matches_with_same_source_end_share_one_tree_slot(monkeypatch):
    tree_sizes = []

    def spy_prefix_maximum(size, least):
        tree_sizes.append(size)
        return PrefixMaximum(size, least)

    monkeypatch.setattr(chaining, "PrefixMaximum", spy_prefix_maximum)
    matches = [Match(10 * line, 0, 7) for line in range(1000)]
    assert chain_scores(matches, bonus=3) == ([10] * 1000, [-1] * 1000)
    assert tree_sizes == [1]
