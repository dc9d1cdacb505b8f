"""Tests for clustering businesses into districts by shared users."""

from collections import Counter

import pytest

from starcast.collaborative import districts
from starcast.collaborative.ratings import RatingMatrix
from starcast.sources.site import Site
from starcast.storage.scratch import short_lived_scratch
from tests.support import collect_rows
from tests.towns import N_TOWNS, make_long_id, write_towns


@pytest.fixture(scope="module")
def matrix(spark, tmp_path_factory):
    data_dir = write_towns(tmp_path_factory.mktemp("towns"))
    return RatingMatrix.from_rows(Site(spark, data_dir).ratings("train"))


def get_district_by_business(matrix):
    with short_lived_scratch(matrix.entries.sparkSession):
        rows = collect_rows(
            matrix.with_business_ids(matrix.districts(), business_id="business_no")
        )
    assert len(rows) == matrix.businesses.count()
    return {business: district for district, business in rows}


def test_towns_form_separate_districts_despite_shared_business(matrix):
    assignments = get_district_by_business(matrix)
    counts_by_town = [
        Counter(assignments.get(make_long_id(town, b)) for b in range(60))
        for town in range(N_TOWNS)
    ]
    dominant_districts = dict(counts.most_common(1)[0] for counts in counts_by_town)
    assert len(dominant_districts) == N_TOWNS and sum(
        dominant_districts.values()
    ) > 0.95 * len(assignments)


def test_oversized_districts_are_split(matrix, monkeypatch):
    monkeypatch.setattr(districts, "CO_RATINGS_PER_DISTRICT", 1000)
    assert max(Counter(get_district_by_business(matrix).values()).values()) < 30


def test_districts_are_recomputed_after_scratch_table_is_deleted(matrix):
    assert get_district_by_business(matrix) == get_district_by_business(matrix)
    assert matrix.districts() is matrix.districts()
