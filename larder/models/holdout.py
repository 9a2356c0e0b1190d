"""Train/holdout split. Held-out rows are excluded from training but still get predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out(id_column: str) -> Column:
    """Flag rows held out for evaluation. Splitting by id keeps the split stable as data grows."""
    return F.col(id_column) % HOLDOUT_MODULUS == 0
