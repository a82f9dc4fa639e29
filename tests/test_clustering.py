"""Test clustering and user segmentation against a NumPy k-means reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tasteloom.plans import audience
from tasteloom.plans.shared_sql import IMPUTED_RATINGS_CTE
from tasteloom.schemas import FEATURE_COLUMNS
from tests import brute_force
from tests.helpers import (
    load_user_baskets,
    load_catalog,
    parse_genre_set,
    collect_sorted_rows,
    fetch_sql_rows,
)

FEATURE_COLUMNS_SQL = ", ".join(FEATURE_COLUMNS)


def load_feature_matrix(data_dir):
    return np.array(
        fetch_sql_rows(
            f"WITH {IMPUTED_RATINGS_CTE} SELECT {FEATURE_COLUMNS_SQL} FROM filled",
            data_dir,
        )
    )


def scale_to_unit_variance(points):
    return points / points.std(axis=0, ddof=1)


def test_taste_segments(spark, data_dir):
    baskets = load_user_baskets(data_dir)
    genres = {
        anime: parse_genre_set(genre)
        for anime, (_, genre) in load_catalog(data_dir).items()
    }
    rows = collect_sorted_rows(audience.user_taste_segments(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (user, len(basket)) for user, basket in baskets.items()
    )

    def compute_genre_fractions(basket):
        counts = Counter(genre for anime in basket for genre in genres[anime])
        return [
            counts[genre] / len(basket)
            for genre in sorted(set().union(*genres.values()))
        ]

    points = np.array([compute_genre_fractions(baskets[row[0]]) for row in rows])
    labels = np.array([row[2] for row in rows])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert [row[3] for row in rows] == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1), abs=1e-7
    )
    assert brute_force.fraction_nearest_own_centroid(points, labels) > 0.95
