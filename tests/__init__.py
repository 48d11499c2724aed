"""Test package. Registers helper modules for pytest assertion rewriting."""

import pytest

pytest.register_assert_rewrite("tests.runs")
