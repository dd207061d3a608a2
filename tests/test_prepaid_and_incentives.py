"""Tests for prepaid reports and incentive trends, with hand-calculated expected values."""

from dealertally.rules import PROPOSED_INCENTIVES
from tests.tables import values


def test_proposed_incentives_are_unique():
    assert len(set(PROPOSED_INCENTIVES)) == len(PROPOSED_INCENTIVES) == 56
