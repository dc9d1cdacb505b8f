"""Synthetic ratings from users who mostly rate businesses in their own town."""

import hashlib
import random

from starcast.session import settings
from tests.support import add_file_positions, write_tables

N_TOWNS = 40


def make_long_id(*parts):
    """Return a 128-character ID, long enough for each copy to show in a job's I/O metrics."""
    return hashlib.sha512(repr(parts).encode()).hexdigest()


def write_towns(data_dir, n_users=4000, draws=14, size=60):
    """Write ratings for towns of `size` businesses. About half the users also rate `airport`."""
    rng = random.Random(8)
    popularity = [1 / (b + 3) for b in range(size)]
    rows = []
    for user in range(n_users):
        business_ids = ["airport"] * (user // N_TOWNS % 2)
        for business in rng.choices(range(size), popularity, k=draws):
            town = user % N_TOWNS if rng.random() < 0.93 else rng.randrange(N_TOWNS)
            business_ids.append(make_long_id(town, business))
        rows += [
            (make_long_id(user), b, float(rng.randint(1, 5)))
            for b in dict.fromkeys(business_ids)
        ]
    return write_tables(data_dir, {"train_ratings": add_file_positions(rows)})


def large_job_conf(spark):
    """Simulate a large job's config. Its many partitions also keep duplicates from compressing."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "80k",
        "spark.sql.shuffle.partitions": "64",
    }
    return settings(spark, conf)
