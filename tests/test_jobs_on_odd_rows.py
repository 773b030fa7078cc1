"""Every job runs over the odd-rows tables (nulls, repeats, repeated keys),
and keyed outputs stay unique on their keys."""

import os

import pytest

from tablesync.plans import ( places,
                             )


def test_location_summary_is_one_row(spark, odd):
    assert places.location_summary_at(spark, odd).count() == 1
