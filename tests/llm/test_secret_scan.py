"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from glyphmill.llm import randomness

NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "org/archive/2024/reports/annual",
    "a-rather-long-title-of-a-blog-post",
    "Donaudampfschifffahrtsgesellschaft",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "A1b2A1b2A1b2A1b2A1b2A1b2A1b2",
    "-" * 30,
]


def random_key(seed, length=40, encoding="base62"):
    return "".join(
        random.Random(seed).choices("".join(randomness.ENCODINGS[encoding]), k=length)
    )


def reference_secret_matches(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(
        "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
    )
    counts = [serialized.count(kind) for kind in ("assign", "access", "hex")]
    return (*counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized)


def test_each_randomness_check_detects_its_target_pattern():
    alphabet = "".join(randomness.ENCODINGS["base62"])
    alternating = "".join(low + high for low, high in zip(alphabet[:31], alphabet[31:]))
    cases = {
        "symbols": "0Aa" * 9,
        "classes": alphabet[35:],
        "runs": alternating,
        "serial": alphabet,
    }
    for name, text in cases.items():
        assert randomness.run_battery(text, "base62")[name] < 1e-4
    p_values = [
        randomness.randomness_p_value(random_key(seed), "base62")
        for seed in range(2000)
    ]
    assert 0.02 < sum(p < 0.05 for p in p_values) / 2000 < 0.08


@pytest.mark.parametrize(
    "statistic, degrees", [(3.841, 1), (5.991, 2), (24.996, 15), (79.082, 60)]
)
def test_chi_squared_tail_matches_known_critical_values(statistic, degrees):
    assert randomness.chi_squared_tail(statistic, degrees) == pytest.approx(
        0.05, abs=1e-4
    )
