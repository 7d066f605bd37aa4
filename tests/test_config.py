import json

import pytest
from liftscope.plans.prepare import PrepareConfig


@pytest.mark.parametrize(
    "described",
    [{"targets": []}, {"fill_method": "guess"}, {"features": ["y"]}, {"targets": "Y"}],
)
def test_rejects_invalid_prepare_config(described):
    with pytest.raises(ValueError):
        PrepareConfig.from_dict(described)
