"""Test suite for studytrail."""

import pytest

pytest.register_assert_rewrite("tests.support")
