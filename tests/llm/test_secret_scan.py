# All keys and passwords in this file are fake test data.
import math
import random
import re
from hashlib import sha256
from statistics import NormalDist
from string import ascii_letters, digits

import numpy as np
import pytest

from tests.llm.support import collect_by_id
from tillcast.llm import jobs
from tillcast.llm.randomness import SIGNIFICANCE_LEVEL, ENCODINGS, assess_randomness

PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def random_key(seed, length, alphabet=digits + ascii_letters):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_job_matches_reference_regexes_and_ignores_prose(spark, corpus_dir, texts):
    rows_by_id = collect_by_id(jobs.secret_spans(spark, corpus_dir))
    for doc_id, text in enumerate(texts):
        spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length in PATTERNS
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        ]
        serialised_spans = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS]
        assert list(rows_by_id[doc_id].values()) == [
            doc_id,
            *counts,
            sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        ]


@pytest.mark.parametrize("encoding", ENCODINGS[:-1], ids=lambda encoding: encoding.name)
def test_random_tokens_are_rejected_at_about_the_nominal_rate(encoding):
    results = [
        assess_randomness(random_key(seed, 200, list(encoding.codes)))
        for seed in range(400)
    ]
    assert sum(result.encoding == encoding.name for result in results) > 390
    for name in ("uniformity", "runs", "serial_correlation"):
        assert 5 <= sum(getattr(result, name) < 0.05 for result in results) <= 40


def chi_squared_tail(statistic, dof):
    """Return the exact upper-tail probability, using the series expansion of the incomplete gamma function."""
    x = max(statistic / 2, 1e-300)
    shapes = dof / 2 + np.arange(2000)
    return 1 - sum(
        math.exp(shape * math.log(x) - x - math.lgamma(shape + 1)) for shape in shapes
    )


@pytest.mark.parametrize("encoding", ENCODINGS[:-1], ids=lambda encoding: encoding.name)
def test_randomness_p_values_match_reference_formulas(encoding):
    alphabet = list(encoding.codes)
    rng = random.Random(4)
    n_compared = 0
    for length in (20, 33, 64, 150, 300) * 10:
        token = "".join(
            rng.choices(alphabet, [rng.uniform(1, 3) for _ in alphabet], k=length)
        )
        if (result := assess_randomness(token)).encoding != encoding.name:
            continue
        bin_edges = np.linspace(
            0, len(alphabet) + 1e-9, min(len(alphabet), length // 4) + 1
        ).astype(int)
        observed = np.histogram(
            [encoding.commonest_first.index(symbol) for symbol in token], bin_edges
        )[0]
        expected = length * np.diff(bin_edges) / len(alphabet)
        uniformity = chi_squared_tail(
            ((observed - expected) ** 2 / expected).sum(), len(observed) - 1
        )
        assert result.uniformity == pytest.approx(uniformity, abs=0.005)

        codes = np.array([alphabet.index(symbol) for symbol in token])
        all_codes = np.arange(len(alphabet))
        runs = 1 + np.count_nonzero(np.diff(codes >= len(alphabet) / 2))
        standardised = (codes - all_codes.mean()) / all_codes.std()
        scores = (runs - (length + 1) / 2) * 2, standardised[1:] @ standardised[:-1]
        p_values = [
            2 * NormalDist(0, math.sqrt(length - 1)).cdf(-abs(score))
            for score in scores
        ]
        assert [result.runs, result.serial_correlation] == pytest.approx(p_values)
        assert result.randomness == pytest.approx(
            chi_squared_tail(-2 * np.log([result.uniformity, *p_values]).sum(), 6)
        )
        n_compared += 1
    assert n_compared > 30


def test_sequential_tokens_pass_uniformity_but_fail_other_randomness_tests():
    result = assess_randomness(digits + ascii_letters)
    assert (
        result.uniformity > 0.5
        and max(result.runs, result.serial_correlation, result.randomness)
        < SIGNIFICANCE_LEVEL
    )
