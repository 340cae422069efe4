"""Tests for watermark-based extraction and backfill of late-arriving rows."""

from __future__ import annotations

from pathlib import Path

import pytest
from tests.rows import frame, sale, values
from tillhouse.plans.steps import rows_to_extract
from tillhouse.schemas import TRANSACTION


def source(spark, *dates):
    return frame(
        spark, [sale(n, txn_date=date) for n, date in enumerate(dates)], TRANSACTION
    )


def test_watermark_filter_is_pushed_down(spark, sample_dir, capsys):
    rows_to_extract(spark, sample_dir).explain("formatted")
    assert "GreaterThanOrEqual(txn_date,2025-08-16)" in capsys.readouterr().out
