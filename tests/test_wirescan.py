"""Wire-scan emittance follows from its fit and calibrations; rescaling touches only the chosen window."""

from __future__ import annotations

import math

import pytest

from beamline.operators import bsrt
from beamline.plans.common import DAY_T2, SPAN_T1, SPAN_T2

M0 = 938.272046


def _bg(e):
    g = (1000 * e + M0) / M0
    return math.sqrt(g * g - 1)


def test_sub_window_outside_loaded_range_is_an_error(spark, tables_dir):
    from beamline.plans.bsrt import emittance_rows as bsrt_rows

    loaded = bsrt_rows(spark, tables_dir)
    with pytest.raises(ValueError):
        bsrt.select_slots(loaded, "B1", 3, SPAN_T1 - 1, DAY_T2, SPAN_T1, SPAN_T2)
