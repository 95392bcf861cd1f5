"""Statistical randomness tests that distinguish machine-generated keys from words, names and patterns."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

# Letter frequencies in English prose, in percent.
ENGLISH_LETTER_FREQUENCIES = {
    "a": 8.0,
    "b": 1.5,
    "c": 3.3,
    "d": 3.8,
    "e": 12.5,
    "f": 2.4,
    "g": 1.9,
    "h": 5.1,
    "i": 7.6,
    "j": 0.2,
    "k": 0.5,
    "l": 4.1,
    "m": 2.5,
    "n": 7.2,
    "o": 7.6,
    "p": 2.1,
    "q": 0.1,
    "r": 6.3,
    "s": 6.5,
    "t": 9.3,
    "u": 2.7,
    "v": 1.1,
    "w": 1.7,
    "x": 0.2,
    "y": 1.7,
    "z": 0.1,
}
# Frequency of each digit or punctuation mark in names and paths (same scale), and the uppercase-to-lowercase ratio.
SIGN_SHARE, CAPITAL_RATIO = 1.0, 0.12

# Probability that a truly random token fails the combined test.
SIGNIFICANCE_LEVEL = 0.001
MAX_NEG_LOG_P = 300


class Encoding:
    """An alphabet used to encode keys, with the relative frequency of each symbol in ordinary text."""

    def __init__(self, name: str, alphabet: str):
        self.name = name
        self.codes = {symbol: code for code, symbol in enumerate(alphabet)}
        weights = {symbol: self._weight(symbol) for symbol in alphabet}
        self.commonest_first = sorted(alphabet, key=weights.get, reverse=True)
        self.text_shares = {
            symbol: weight / sum(weights.values()) for symbol, weight in weights.items()
        }

    def _weight(self, symbol: str) -> float:
        is_uppercase_variant = symbol.isupper() and symbol.lower() in self.codes
        return ENGLISH_LETTER_FREQUENCIES.get(symbol.lower(), SIGN_SHARE) * (
            CAPITAL_RATIO if is_uppercase_variant else 1
        )


# Ordered by alphabet size, because a token is assigned the first encoding that contains all its symbols.
ENCODINGS = (
    Encoding("hex", digits + "abcdef"),
    Encoding("hex", digits + "ABCDEF"),
    Encoding("base32", ascii_uppercase + "234567"),
    Encoding("base36", digits + ascii_lowercase),
    Encoding("base36", digits + ascii_uppercase),
    Encoding("base62", digits + ascii_letters),
    Encoding("base64", digits + ascii_letters + "+/"),
    Encoding("base64url", digits + ascii_letters + "-_"),
    Encoding("mixed", digits + ascii_letters + "+/-_"),
)


class RandomnessResult(NamedTuple):
    """P-values for one token. The first three are small if it is not random, the last if it is not ordinary text."""

    encoding: str
    uniformity: float
    runs: float
    serial_correlation: float
    ordinary_text: float

    @property
    def randomness(self) -> float:
        """Combined p-value of the three randomness tests, using Fisher's method."""
        product = max(self.uniformity * self.runs * self.serial_correlation, 1e-300)
        return product * (1 - math.log(product) + math.log(product) ** 2 / 2)

    @property
    def evidence(self) -> int:
        """Evidence against ordinary text in whole decibels (-10 log10 p), or 0 if the token fails the combined test."""
        if self.randomness < SIGNIFICANCE_LEVEL:
            return 0
        return min(
            MAX_NEG_LOG_P, int(-10 * math.log10(max(self.ordinary_text, 1e-300)))
        )


def assess_randomness(token: str) -> RandomnessResult:
    """Infer the encoding of a token of two or more symbols and test it against uniform draws from that alphabet.

    Randomness tests have little power on short tokens, so a short word can pass them. ``ordinary_text`` therefore
    tests the opposite null hypothesis: it is the probability that text of this length looks at least as uniform.
    Only longer tokens can make that p-value small.
    """
    counts = Counter(token)
    encoding = next(
        candidate for candidate in ENCODINGS if counts.keys() <= candidate.codes.keys()
    )
    statistic, dof, noncentrality = _chi_squared(counts, encoding)
    alphabet_size = len(encoding.codes)
    n_pairs = len(token) - 1
    centred_codes = (
        encoding.codes[symbol] - (alphabet_size - 1) / 2 for symbol in token
    )
    sign_changes = lag_product_sum = 0
    for current_code, next_code in pairwise(centred_codes):
        sign_changes += current_code * next_code < 0
        lag_product_sum += current_code * next_code
    # Normal approximations to the central (Wilson-Hilferty) and non-central (Sankaran) chi-squared distributions.
    variance = 2 / (9 * dof)
    dof_offset = (dof - 1) / 2
    return RandomnessResult(
        encoding.name,
        uniformity=_normal_survival(
            (math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
        ),
        runs=2 * _normal_survival(abs(2 * sign_changes - n_pairs) / math.sqrt(n_pairs)),
        serial_correlation=2
        * _normal_survival(
            abs(lag_product_sum) * 12 / (alphabet_size**2 - 1) / math.sqrt(n_pairs)
        ),
        ordinary_text=_normal_survival(
            math.sqrt(noncentrality + dof_offset)
            - math.sqrt(max(statistic, dof) - dof_offset)
        ),
    )


def _chi_squared(counts: Counter, encoding: Encoding) -> tuple[float, int, float]:
    """Return Pearson's statistic, its degrees of freedom, and the non-centrality parameter for ordinary text.

    Symbols with similar text frequencies are binned together so that each bin has an expected count of four or more.
    """
    length = counts.total()
    alphabet_size = len(encoding.codes)
    n_bins = max(2, min(alphabet_size, length // 4))
    statistic = noncentrality = 0.0
    for bin_index in range(n_bins):
        symbols = encoding.commonest_first[
            bin_index
            * alphabet_size
            // n_bins : (bin_index + 1)
            * alphabet_size
            // n_bins
        ]
        expected = length * len(symbols) / alphabet_size
        statistic += (
            sum(counts[symbol] for symbol in symbols) - expected
        ) ** 2 / expected
        noncentrality += (
            length * sum(map(encoding.text_shares.get, symbols)) - expected
        ) ** 2 / expected
    return statistic, n_bins - 1, noncentrality


def _normal_survival(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2
