"""Column expressions for class labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

N_CLASSES = 10

# Reported losses clip probabilities to this minimum so that no sample has an infinite loss.
PROBABILITY_FLOOR = 1e-7


def is_valid_label(label: str = "label", n_classes: int = N_CLASSES) -> Column:
    """Check whether the label is a valid class index. Never returns null."""
    return F.expr(f"{label} IS NOT NULL AND {label} >= 0 AND {label} < {n_classes}")


def to_one_hot(label: str = "label", n_classes: int = N_CLASSES) -> Column:
    """One-hot encode a label. An invalid label fails the query."""
    vector = F.expr(f"array_insert(array_repeat(0D, {n_classes - 1}), {label} + 1, 1D)")
    error = F.expr(
        f"raise_error(concat('not a class label: ', nvl(string({label}), 'null')))"
    )
    return F.when(is_valid_label(label, n_classes), vector).otherwise(error)


def cross_entropy(probability: str = "probability", label: str = "label") -> Column:
    """Compute the per-sample cross-entropy loss from an array of class probabilities."""
    return F.expr(f"-ln(greatest({probability}[{label}], {PROBABILITY_FLOOR}D))")
