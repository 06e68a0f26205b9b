"""Value-at-risk quantiles for any confidence level."""

from __future__ import annotations

import pytest

from marketlens.params import ReturnParams


@pytest.mark.parametrize("level, z", [(0.95, 1.645), (0.99, 2.326), (0.975, 1.959964), (0.5, 0.0)])
def test_var_quantile(level, z):
    assert ReturnParams(var_confidence_level=level).var_z == pytest.approx(z, abs=1e-6)


@pytest.mark.parametrize("level", [0, 1, 1.5])
def test_var_quantile_needs_a_probability(level):
    with pytest.raises(ValueError):
        ReturnParams(var_confidence_level=level).var_z
