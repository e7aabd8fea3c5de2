"""Test data builders and simple, unoptimized reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.tables", "tests.support.pdf_reader")
