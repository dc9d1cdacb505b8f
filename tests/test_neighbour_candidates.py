"""Tests for the shuffle cost of approximate neighbour search."""

from starcast.collaborative.neighbours import ApproximateNeighbours
from tests.support import run_with_stage_metrics, count_shuffle_read_rows
from tests.test_similarity_sums import sparse_matrix


def test_candidates_with_too_few_common_users_are_not_shuffled(spark):
    matrix = sparse_matrix(spark)
    stages = run_with_stage_metrics(
        spark, lambda: ApproximateNeighbours().find(matrix).count()
    )
    assert count_shuffle_read_rows(stages) < 3 * matrix.n_ratings
