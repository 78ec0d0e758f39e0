"""Loaders, metrics, profiling without SQL statements, and demand sensing.

Jobs with a plain-SQL statement are compared with it; the others are
compared with brute-force pandas versions of the same rule.
"""

import math

import numpy as np
import pandas as pd
import pytest
from pricewell.operators import features as fe


def test_family_tables_cover_fixed_families():
    assert fe.FAMILIES == ("POLYOLEFINS", "AROMATICS", "GLYCOLS", "SOLVENTS", "INTERMEDIATES",
                           "SPECIALTIES")
