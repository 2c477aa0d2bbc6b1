"""Tests for text quality rules. All low-quality samples are synthetic."""

import pyarrow.parquet as pq
import pytest

from hearsift.llm.quality import Rule
from hearsift.llm.queries import quality_rules
from tests.rows import values


def test_rule_rejects_unknown_metric():
    with pytest.raises(ValueError, match="n_pages"):
        Rule("pages", "n_pages", at_least=1)
