"""Ensemble weights are matched to members by name."""

import pytest

from panelcast.plans.training import _weights_by_name


def test_order_does_not_matter_and_names_must_match():
    names = ["a_pred", "b_pred", "other_run"]
    one = _weights_by_name({"a": 0.2, "b_pred": 0.3, "other_run": 0.5}, ["a", "b"], names)
    assert one == _weights_by_name({"other_run": 0.5, "b": 0.3, "a": 0.2}, ["a", "b"], names)
    assert one == {"a_pred": 0.2, "b_pred": 0.3, "other_run": 0.5}
    for wrong in ({"a": 1.0}, {"a": 0.2, "b": 0.3, "c": 0.5}):
        with pytest.raises(ValueError, match="weights must name"):
            _weights_by_name(wrong, ["a", "b"], names)
