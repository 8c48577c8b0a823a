"""Tests for the clubmart library."""

import pytest

pytest.register_assert_rewrite("tests.support")
