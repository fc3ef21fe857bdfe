"""Statistical tests of whether a string was drawn uniformly from the alphabet of its encoding."""

import math
import string

import numpy as np

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase

# Character classes of common encodings, ordered by increasing alphabet size.
ENCODINGS = {
    "hex": (_DIGITS, "abcdef"),
    "upper_hex": (_DIGITS, "ABCDEF"),
    "base32": ("234567", _UPPER),
    "base36": (_DIGITS, _LOWER),
    "upper_base36": (_DIGITS, _UPPER),
    "base62": (_DIGITS, _UPPER, _LOWER),
    "base64": (_DIGITS + "+/", _UPPER, _LOWER),
    "base64_url": (_DIGITS + "-_", _UPPER, _LOWER),
}


def infer_encoding(candidate: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers ``candidate``.

    Return None if none matches, or if it has only lowercase letters, only uppercase or only digits.
    """
    chars = set(candidate)
    if any(chars.issubset(char_class) for char_class in (_LOWER, _UPPER, _DIGITS)):
        return None
    return next(
        (
            name
            for name, classes in ENCODINGS.items()
            if chars.issubset("".join(classes))
        ),
        None,
    )


def randomness_p_value(candidate: str, encoding: str) -> float:
    """Combine the p-values of the randomness tests using Simes' method."""
    p_values = sorted(run_battery(candidate, encoding).values())
    return min(p * len(p_values) / rank for rank, p in enumerate(p_values, 1))


def run_battery(candidate: str, encoding: str) -> dict[str, float]:
    """Run the randomness tests and return their p-values by test name.

    Uniformity is tested both by symbol and by character class, since a short string has too few
    observations per symbol.
    """
    classes = ENCODINGS[encoding]
    alphabet = "".join(classes).encode()
    index_bytes = candidate.encode().translate(
        bytes.maketrans(alphabet, bytes(range(len(alphabet))))
    )
    values = np.frombuffer(index_bytes, np.uint8)
    symbol_counts = np.bincount(values, minlength=len(alphabet))
    sizes = np.array([len(members) for members in classes])
    return {
        "symbols": _uniformity_p_value(symbol_counts, np.ones(len(alphabet))),
        "classes": _uniformity_p_value(
            np.add.reduceat(symbol_counts, sizes.cumsum() - sizes), sizes
        ),
        "runs": _runs_p_value(values >= len(alphabet) / 2),
        "serial": _serial_correlation_p_value(values - values.mean()),
    }


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Compute the chi-squared survival function using its finite series expansion."""
    if statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    powers = (i / 2 for i in range(dof % 2, dof - 1, 2))
    series = sum(
        math.exp(k * math.log(half_stat) - half_stat - math.lgamma(k + 1))
        for k in powers
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half_stat)))


def _uniformity_p_value(observed: np.ndarray, sizes: np.ndarray) -> float:
    expected = observed.sum() * sizes / sizes.sum()
    return chi_squared_tail(
        ((observed - expected) ** 2 / expected).sum(), len(sizes) - 1
    )


def _runs_p_value(is_high: np.ndarray) -> float:
    """Return the p-value of a runs test.

    Under the null hypothesis, adjacent symbols are in different alphabet halves with probability 0.5.
    """
    n_pairs = len(is_high) - 1
    return _two_sided_normal_p_value(
        (2 * np.count_nonzero(is_high[1:] != is_high[:-1]) - n_pairs) / n_pairs**0.5
    )


def _serial_correlation_p_value(centred: np.ndarray) -> float:
    sum_squares, n = centred @ centred, len(centred)
    correlation = centred[1:] @ centred[:-1] / sum_squares if sum_squares else 1.0
    return _two_sided_normal_p_value((correlation + 1 / n) * math.sqrt(n))


def _two_sided_normal_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
